"""Relationships between bus plates, vehicle ids and terminal codes, and their change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.feeds import BUS
from fleetfeed.operators import graphs, parsing
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.ordering import RunRule, collapse_runs, number_rows
from fleetfeed.session import materialize, resolve_output_folder
from fleetfeed.sinks.tables import StoredTable
from fleetfeed.sources.archive import Archive

_IDENTITY_COLUMNS = ["vehicle_no", "vehicle_id", "vehicle_code"]


def _read_bus_records(spark: SparkSession, source: str) -> DataFrame:
    records = parsing.filter_good_lines(Archive(spark, source).lines(BUS), BUS)
    return records.withColumnsRenamed(
        dict(zip(BUS.identity, _IDENTITY_COLUMNS, strict=True))
    )


def bus_plate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find plates with multiple identities in one file, which a rewrite would merge into one.

    Returns one row per identity of each such plate. `is_main` flags the identity with the most
    records, with ties broken by the smallest id, then the smallest code.
    """
    plate_key = ["src_file", "vehicle_no"]
    sort_key = "struct(-n_records, vehicle_id, vehicle_code)"
    identities = LookupTable.of(
        _read_bus_records(spark, source)
        .groupBy("src_file", *_IDENTITY_COLUMNS)
        .agg(
            F.count("*").alias("n_records"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    conflicts = identities.narrowed(
        lambda df: df.groupBy(*plate_key)
        .agg(F.count("*").alias("n_identities"), F.expr(f"min({sort_key}) AS main"))
        .filter("n_identities > 1")
    )
    return conflicts.attach(
        identities.entries, plate_key, "inner", spread_by=sort_key
    ).selectExpr(
        "src_file",
        *_IDENTITY_COLUMNS,
        "n_identities",
        "n_records",
        "first_time",
        "last_time",
        f"{sort_key} = main AS is_main",
    )


def bus_identity_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each plate's ids and terminal codes to `<output>/bus_history`.

    Each version is valid from its first record until the next version starts.
    """
    rule = RunRule(keys=["vehicle_no"], same=["vehicle_id", "vehicle_code"])
    runs = collapse_runs(_read_bus_records(spark, source), rule)
    versions = number_rows(runs, ["vehicle_no"], ["first_event_time", "first_line_id"])
    next_versions = versions.selectExpr(
        "vehicle_no", "position - 1 AS position", "first_event_time AS valid_to"
    )
    history = versions.join(
        next_versions, ["vehicle_no", "position"], "left"
    ).selectExpr(
        "vehicle_no",
        "position AS version",
        "vehicle_id",
        "vehicle_code",
        "first_event_time AS valid_from",
        "valid_to",
        "n_rows AS n_records",
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/bus_history")
    table.replace(history)
    return table.read()


def bus_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group bus identities into connected components linked by a shared plate, id or code.

    Mapping each group as a unit keeps a bus traceable across plate or terminal changes. Empty
    values do not create edges. The group id is the component's lowest line id.
    """
    identities = materialize(
        _read_bus_records(spark, source)
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(F.min("line_id").alias("node"))
    )
    unpivot_expr = (
        f"posexplode(array({', '.join(_IDENTITY_COLUMNS)})) AS (field, value)"
    )
    node_values = identities.selectExpr("node AS a", unpivot_expr).filter("value != ''")

    # Link nodes that share a value to the smallest such node, rather than pairwise.
    min_node_by_value = LookupTable.of(
        node_values.groupBy("field", "value").agg(F.min("a").alias("b"))
    )
    edges = min_node_by_value.attach(node_values, ["field", "value"], spread_by="a")

    members = LookupTable.of(graphs.with_component(identities, edges))
    group_counts = members.narrowed(
        lambda df: df.groupBy("component").agg(
            F.count("*").alias("n_identities"),
            F.expr("count(DISTINCT nullif(vehicle_no, '')) AS n_plates"),
        )
    )
    return group_counts.attach(
        members.entries, ["component"], spread_by="node"
    ).selectExpr(
        *_IDENTITY_COLUMNS, "component AS group_id", "n_identities", "n_plates"
    )
