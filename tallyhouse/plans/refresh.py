"""The refresh job: load export files into raw tables, then build the star schema and marts.

Layers exchange data only through stored tables. Each layer is written, validated and only then published.
The first failure stops the run; the failed layer and all downstream layers keep their last published tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import bronze, gold, silver
from tallyhouse.plans.lineage import Lineage
from tallyhouse.sources.dropfolder import DropFolder
from tallyhouse.sources.warehouse import (
    BRONZE,
    FAILED,
    GOLD,
    LAYERS,
    SILVER,
    SKIPPED,
    STARTED,
    LayerTables,
    Warehouse,
)


class LayerFailed(Exception):
    """Raised when a refresh fails in ``layer``. The original exception is chained."""

    def __init__(self, layer: str, cause: Exception):
        super().__init__(f"the {layer} layer failed: {cause}")
        self.layer = layer


def refresh(
    warehouse: Warehouse,
    source: str | None = None,
    products: DataFrame | None = None,
    from_layer: str = BRONZE,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Rebuild ``from_layer`` and all downstream layers, and return row counts and control totals for all thirteen tables.

    Only bronze needs ``source``, the drop folder, and only silver needs ``products``, the product master.
    Exchange ``rates`` are stored alongside the raw tables and retained until a refresh supplies new ones.
    """
    if from_layer not in LAYERS:
        raise ValueError(
            f"unknown layer {from_layer!r}; choose from {', '.join(LAYERS)}"
        )
    layers = LAYERS[LAYERS.index(from_layer) :]
    if BRONZE in layers and source is None:
        raise ValueError("the bronze layer needs a source folder")
    if SILVER in layers and products is None:
        raise ValueError("the silver layer needs the product master")

    def read_raw(name: str) -> DataFrame:
        return (
            products
            if name == "product_master"
            else bronze.raw_table(warehouse.published(BRONZE), name)
        )

    builders = {
        BRONZE: partial(_land, warehouse, source, rates),
        SILVER: lambda tables: silver.build(Lineage(read_raw), tables),
        GOLD: lambda tables: gold.build(warehouse.published(SILVER), tables),
    }
    _run_layers(warehouse, {layer: builders[layer] for layer in layers})
    return warehouse_summary(warehouse)


def resume(
    warehouse: Warehouse,
    source: str | None = None,
    products: DataFrame | None = None,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Resume a failed or killed refresh from the first stale layer in the run log."""
    layer = warehouse.first_stale_layer()
    return (
        refresh(warehouse, source, products, layer, rates)
        if layer
        else warehouse_summary(warehouse)
    )


def ingest_exports(warehouse: Warehouse, source: str) -> DataFrame:
    """Rebuild only the bronze layer from a drop folder, and return its summary."""
    _run_layers(warehouse, {BRONZE: partial(_land, warehouse, source, None)})
    return bronze.summary(warehouse.published(BRONZE))


def ingest_tables(warehouse: Warehouse, lineage: Lineage) -> None:
    """Rebuild only the bronze layer from landed tables and their exchange rates."""

    def build_bronze(tables: LayerTables) -> None:
        bronze.copy_landed_tables(lineage.raw, tables)
        tables.write({bronze.RATES: lineage.raw(bronze.RATES)})

    _run_layers(warehouse, {BRONZE: build_bronze})


def publish_star_and_marts(
    warehouse: Warehouse, build_silver: Callable[[LayerTables], None]
) -> None:
    """Rebuild the silver layer with the ``build_silver`` callback, then rebuild the marts."""
    _run_layers(
        warehouse,
        {
            SILVER: build_silver,
            GOLD: lambda tables: gold.build(warehouse.published(SILVER), tables),
        },
    )


def overwrite_platform_facts(
    warehouse: Warehouse, platform: str, facts: Mapping[str, DataFrame]
) -> None:
    """Overwrite one platform's fact rows with ``facts``, and recompute that platform's mart rows.

    If an earlier run left the warehouse stale, the marts are fully rebuilt.
    """
    silver_tables = warehouse.published(SILVER)
    stale_layer = warehouse.first_stale_layer()
    build_marts = (
        gold.build
        if stale_layer
        else partial(gold.revise, warehouse.published(GOLD), platform)
    )
    builders = {
        SILVER: lambda tables: silver.update_tables(
            silver_tables, tables, facts, platform
        ),
        GOLD: lambda tables: build_marts(warehouse.published(SILVER), tables),
    }
    _run_layers(warehouse, builders)


def publish_star(warehouse: Warehouse, lineage: Lineage) -> DataFrame:
    """Rebuild only the silver layer from the raw tables of ``lineage``, and return its per-platform report."""
    _run_layers(warehouse, {SILVER: lambda tables: silver.build(lineage, tables)})
    return silver.report(warehouse.published(SILVER))


def publish_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild only the gold layer from the stored star schema, and return its summary."""
    _run_layers(
        warehouse,
        {GOLD: lambda tables: gold.build(warehouse.published(SILVER), tables)},
    )
    return gold.summary(warehouse.published(GOLD))


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and control total of each published table."""
    return union_by_name(
        summarise(warehouse.published(layer)).select(
            F.lit(layer).alias("layer"), "table_name", "row_count", "control_total"
        )
        for layer, summarise in (
            (BRONZE, bronze.summary),
            (SILVER, silver.summary),
            (GOLD, gold.summary),
        )
    )


def _land(
    warehouse: Warehouse, source: str, rates: DataFrame | None, tables: LayerTables
) -> None:
    bronze.build(DropFolder(warehouse.spark, source), tables)
    if rates is not None or bronze.RATES in warehouse.published_tables():
        tables.write(
            {bronze.RATES: warehouse.table(bronze.RATES) if rates is None else rates}
        )


def _run_layers(
    warehouse: Warehouse, builders: Mapping[str, Callable[[LayerTables], None]]
) -> None:
    run_id = warehouse.last_run() + 1
    pending_layers = list(builders)
    while pending_layers:
        layer = pending_layers.pop(0)
        warehouse.record(run_id, layer, STARTED)
        tables = warehouse.draft(layer)
        try:
            builders[layer](tables)
        except Exception as error:
            warehouse.record(run_id, layer, FAILED, error=str(error))
            for downstream_layer in pending_layers:
                warehouse.record(run_id, downstream_layer, SKIPPED)
            raise LayerFailed(layer, error) from error
        warehouse.publish(run_id, layer, tables)
