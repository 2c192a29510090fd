"""Model persistence, backed by a table with one forest per symbol."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotemill.forecast.model import TREE_SCHEMA
from quotemill.forecast.trees import LEAF
from quotemill.operators.history import filter_by_symbols
from quotemill.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from quotemill.sources import files
from quotemill.sources.keyed import KeyedTable, Layout

log = logging.getLogger(__name__)

_NODE_SCHEMA = build_schema(
    feature=INT, threshold=DOUBLE, left=INT, right=INT, value=DOUBLE, gain=DOUBLE
)

# Forests are saved as ``compact_trees``. The legacy ``trees`` format, with one struct per node, can still be loaded.
MODELS_LAYOUT = Layout(
    build_schema(
        symbol=STRING,
        train_rows=BIGINT,
        compact_trees=ArrayType(TREE_SCHEMA),
        trees=ArrayType(ArrayType(_NODE_SCHEMA)),
    ),
    key=("symbol",),
    bulky=True,
)


class ModelStore:
    """Save and load per-symbol models in a directory.

    Symbols are stored as column values and never used in paths, so any string is a safe symbol. Models are
    stored as plain numeric data, so loading them executes no code.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, MODELS_LAYOUT)

    def save(self, models_df: DataFrame) -> int:
        """Upsert models by symbol and return the number saved. Models for other symbols are unchanged."""
        return self.table.upsert(
            models_df.withColumns(
                {"compact_trees": F.col("trees"), "trees": F.lit(None)}
            )
        ).rows

    def load(self, symbols: Sequence[str] | None = None) -> DataFrame:
        """Load the current models for ``symbols`` (all by default). The result is empty if none have been saved."""
        return self._models(lambda: filter_by_symbols(self.table.read(), symbols))

    def load_for(self, df: DataFrame) -> DataFrame:
        """Load the current models for the symbols in ``df``, without shuffling the models."""
        return self._models(
            lambda: self.table.read_matching(df.select("symbol"), days=None)
        )

    def _models(self, read_table: Callable[[], DataFrame]) -> DataFrame:
        spark = self.table.spark
        folder = self.table.location
        if files.exists(spark, folder):
            models_df = read_table()
        else:
            log.warning("no models have been saved in %s", folder)
            models_df = files.create_empty_df(spark, MODELS_LAYOUT.schema)
        trees = F.coalesce("compact_trees", F.transform("trees", _compact_tree))
        return models_df.select("symbol", "train_rows", trees.alias("trees"))


def _compact_tree(nodes: Column) -> Column:
    internal_nodes = F.filter(nodes, lambda node: node["feature"] != LEAF)
    leaves = F.filter(nodes, lambda node: node["feature"] == LEAF)
    return F.struct(
        nodes["feature"],
        internal_nodes["threshold"],
        leaves["value"],
        internal_nodes["value"],
        internal_nodes["gain"],
    ).cast(TREE_SCHEMA)
