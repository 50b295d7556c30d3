"""Test that each pipeline stage takes effect and leaves clean documents unchanged. All text is synthetic."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    replace_random_words,
    junk,
    prose,
    table,
    with_clashing_columns,
)
from tillhouse.llm.tables import read_table, store
from tillhouse.session import CHECKPOINT_DIR_KEY

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_tables(**tables) -> str:
        for name, schema in SCHEMAS.items():
            df = with_clashing_columns(table(spark, tables.get(name, []), schema))
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_defect(spark, corpus, encode):
    texts = {
        doc_id: (junk if doc_id % 4 == 0 else prose)(doc_id, 150 + doc_id)
        for doc_id in range(80)
    }
    passage = prose("passage", 60)
    item = prose("item", 25)
    texts |= {
        100: texts[1],
        101: replace_random_words(texts[2], 0, 1),
        104: f"{prose(104, 90)} {item} {prose(-104, 90)}",
    }
    unique_parts = {
        102: (prose(102, 90) + "x", "u" + prose(-102, 90)),
        103: (prose(103, 90) + "y", "v" + prose(-103, 90)),
    }
    texts |= {
        doc_id: f" {passage} ".join(parts) for doc_id, parts in unique_parts.items()
    }
    data_dir = corpus(
        documents=[
            (doc_id, text, None, len(text))
            for doc_id, text in [*texts.items(), (3, texts[3])]
        ],
        labels=[(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)],
        benchmark=[(1, item)],
    )

    filtered = {
        doc_id: text for doc_id, text in texts.items() if doc_id % 4 or doc_id >= 100
    }
    deduplicated = {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (100, 101)
    }
    passages_removed = deduplicated | {
        doc_id: "".join(parts) for doc_id, parts in unique_parts.items()
    }
    decontaminated = {
        doc_id: text for doc_id, text in passages_removed.items() if doc_id != 104
    }
    docs = read_table(spark, data_dir, "documents")
    input_dtypes = docs.dtypes
    expected_by_stage = [
        [*filtered.items(), (3, texts[3])],
        deduplicated.items(),
        passages_removed.items(),
        decontaminated.items(),
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = store(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        assert_rows(
            docs.select("doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )
    tokens_by_doc = {doc_id: [] for doc_id in decontaminated}
    for doc_id, _, _, token_ids, *_ in sorted(
        collect_rows(corpus_pipeline.pack(spark, docs, data_dir))
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0] for doc_id, text in decontaminated.items()
    }


def test_null_empty_and_very_long_texts_pass_through(spark, corpus, encode):
    rows = [(1, None), (2, ""), (None, "no id"), (3, prose("long", 100_000))]
    packed_df = corpus_pipeline.run(
        spark, corpus(documents=rows, labels=[(None, None)], benchmark=[(None, None)])
    )
    assert_rows(
        packed_df.groupBy("doc_id").sum("length"),
        [(doc_id, len(encode(text)) + 1) for doc_id, text in rows],
    )


def test_empty_input_returns_no_rows_and_keeps_only_final_checkpoint(spark, corpus):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_paths = set(checkpoint_dir.iterdir())
    assert_rows(corpus_pipeline.run(spark, corpus()), [])
    assert [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["packing"]
