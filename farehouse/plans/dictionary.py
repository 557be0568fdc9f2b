"""The data dictionary: schema, test coverage and lineage for each source and model."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from farehouse.operators.frames import explode_variants, union_all
from farehouse.plans.layout import MODELS, MONTHLY_FILES, Warehouse
from farehouse.quality.rules import WAREHOUSE_TESTS
from farehouse.sources.catalogue import month_table_name
from farehouse.sources.trips import read_month
from farehouse.sources.zones import read_zone_lookup


def publish_dictionary(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the data dictionary, with one row per column of each source and model.

    Columns, types and row counts come from the data. Descriptions, dependencies and tests come
    from declared metadata.
    """
    catalogue = warehouse.catalogue()
    descriptions = catalogue.named_descriptions()
    entries = []
    for name, path in catalogue.named_paths().items():
        read = read_zone_lookup if path == catalogue.zones else read_month
        entries.append(
            _build_dictionary_entries(
                name, read(warehouse.spark, path), "raw", descriptions[name], ()
            )
        )
    monthly_tables = [month_table_name(month) for month in catalogue.months]
    for name, df in warehouse.models().items():
        model = MODELS[name]
        inputs = monthly_tables if MONTHLY_FILES in model.inputs else model.inputs
        entries.append(
            _build_dictionary_entries(name, df, model.layer, model.description, inputs)
        )
    return warehouse.table("data_dictionary").overwrite(union_all(entries)).read()


def _build_dictionary_entries(
    relation: str, df: DataFrame, layer: str, description: str, inputs: Iterable[str]
) -> DataFrame:
    test_counts = Counter(test.column for test in WAREHOUSE_TESTS.get(relation, ()))
    column_entries = (
        {
            "column_name": lit(column),
            "layer": lit(layer),
            "data_type": lit(data_type),
            "test_count": lit(test_counts[column]),
        }
        for column, data_type in df.dtypes
    )
    return df.agg(count("*").alias("row_count")).select(
        lit(relation).alias("relation"),
        explode_variants(*column_entries),
        "row_count",
        lit(description).alias("description"),
        lit(",".join(sorted(inputs))).alias("depends_on"),
    )
