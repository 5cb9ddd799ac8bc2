"""Permutation importance: the increase in log loss when one feature is permuted across customers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from offerscore.functions.features import MODEL_INPUTS
from offerscore.functions.walk import TreeTraversal, compute_log_losses
from offerscore.model import TreeModel
from offerscore.operators.batches import batch_to_arrays, select_as_doubles
from offerscore.operators.joins import join_reports_by_key
from offerscore.operators.metrics import labelled
from offerscore.schema import KEY
from offerscore.sources.scratch import materialize

BLOCK_ROWS = 8192


def compute_permutation_losses(
    features: DataFrame, model: TreeModel, seed: int = 42
) -> DataFrame:
    """Return the baseline log loss and its increase per feature; both are null unless both classes are present.

    A seeded hash of the unique customer id assigns labelled customers to random blocks of about
    ``BLOCK_ROWS`` rows and orders each block randomly. Rotating a feature by one row within a block
    therefore gives each customer the value of another random customer. The same permutation is used for
    all features, and only the trees that use the permuted feature are re-evaluated.
    """
    key_hash = xxhash64(lit(seed), KEY)
    customers = materialize(
        select_as_doubles(
            labelled(features).withColumn("lot", key_hash),
            MODEL_INPUTS,
            keep=["lot", "label"],
        )
    )
    num_blocks = max(1, math.ceil(customers.count() / BLOCK_ROWS))

    def compute_block_losses(block: pa.Table) -> pa.Table:
        inputs = batch_to_arrays(block.sort_by("lot"))
        variant_margins = TreeTraversal(inputs).variants(
            model, [{}, *({name: np.roll(inputs[name], 1)} for name in MODEL_INPUTS)]
        )
        baseline_loss, *permuted_losses = (
            compute_log_losses(margins, inputs["label"]).sum()
            for margins in variant_margins
        )
        block_stats = {
            "rows": len(block),
            "responders": int(inputs["label"].sum()),
            "baseline": baseline_loss,
        }
        return pa.Table.from_pylist(
            [
                {"feature": name, **block_stats, "increase": loss - baseline_loss}
                for name, loss in zip(MODEL_INPUTS, permuted_losses)
            ]
        )

    losses = (
        customers.groupBy(pmod("lot", lit(num_blocks)))
        .applyInArrow(
            compute_block_losses,
            "feature string, rows bigint, responders bigint, baseline double, increase double",
        )
        .groupBy("feature")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "responders", "baseline", "increase")
            )
        )
        .where("responders BETWEEN 1 AND rows - 1")
        .selectExpr(
            "feature",
            "baseline / rows AS baseline_log_loss",
            "increase / rows AS log_loss_increase",
        )
    )
    return join_reports_by_key("feature", MODEL_INPUTS, losses)
