"""Find and erase the stored personal data of specified users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import text_at, with_parsed_body
from tillhouse.operators.changes import DELETE, MAXWELL, get_changed_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keyed import latest_per_key

# Columns that identify or describe the user in fact rows.
_USER_COLUMNS = ("uid", "user_id", "user_age_group", "user_gender")


def get_deleted_users(db_changes: DataFrame) -> DataFrame:
    """Return the ``id`` of each user whose latest change in the Maxwell feed is a delete."""
    changes = get_changed_rows(db_changes, MAXWELL, "user_info").selectExpr(
        "row_id AS id", "seq", "op"
    )
    return (
        latest_per_key(changes.dropna(subset="id"), ["id"], "seq")
        .where(F.col("op") == DELETE)
        .select("id")
    )


def with_owner(rows: DataFrame) -> DataFrame:
    """Add ``owner``, the user id in a raw log, device day, sale or user record."""
    if "body" in rows.columns:
        return (
            with_parsed_body(rows)
            .withColumn("owner", _parse_user_id(text_at("doc.common.uid")))
            .drop("doc")
        )
    if "uid" in rows.columns:
        return rows.withColumn("owner", _parse_user_id(F.col("uid")))
    return rows.withColumn(
        "owner", F.col("user_id" if "user_id" in rows.columns else "id")
    )


def filter_by_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows that reference any of ``users``, a DataFrame of distinct ``id`` values."""
    return lookup_join(with_owner(rows), users.toDF("owner"), "owner", "left_semi")


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the user records and raw logs of ``users``. Keep their other rows, with user columns set to null."""
    flagged = lookup_join(
        with_owner(rows), users.selectExpr("id AS owner", "true AS erased"), "owner"
    )
    not_erased = F.col("erased").isNull()
    redactions = {
        name: F.when(not_erased, F.col(name))
        for name in _USER_COLUMNS
        if name in rows.columns
    }
    return (
        flagged.withColumns(redactions) if redactions else flagged.where(not_erased)
    ).select(*rows.columns)


def _parse_user_id(uid: Column) -> Column:
    return F.regexp_extract(uid, r"\A[0-9]{1,18}\z", 0).try_cast("long")
