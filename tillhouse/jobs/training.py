"""Model training and batch scoring jobs."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import instant_literal
from tillhouse.models import propensity
from tillhouse.operators.sales import OrderHistory
from tillhouse.sources.inputs import ShopInputs
from tillhouse.warehouse import Warehouse

PAYMENT_MODEL = "payment_propensity"


def train_payment_model(inputs: ShopInputs, warehouse: Warehouse, before: date) -> None:
    """Train and save a new payment propensity model version on orders created before the given date."""
    training_orders = (
        OrderHistory(inputs)
        .orders()
        .where(F.col("create_time") < instant_literal(before))
    )
    model = propensity.train(training_orders, inputs.table("user_info"))
    versions = warehouse.model_versions(PAYMENT_MODEL)
    versions.add_folder(max(map(int, versions.names()), default=0) + 1, model.save)


def score_payments(inputs: ShopInputs, warehouse: Warehouse, since: date) -> DataFrame:
    """Score orders created on or after ``since`` with the latest saved payment model."""
    recent_orders = (
        OrderHistory(inputs)
        .orders()
        .where(F.col("create_time") >= instant_literal(since))
    )
    versions = warehouse.model_versions(PAYMENT_MODEL)
    if not versions.names():
        raise FileNotFoundError(
            f"No model has been saved under {versions.uri}; train one first"
        )
    model = PipelineModel.load((versions / max(map(int, versions.names()))).uri)
    return propensity.score(model, recent_orders, inputs.table("user_info"))
