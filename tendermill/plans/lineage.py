"""Column-level lineage catalog for warehouse tables and measures.

Each load records its job, run, rules and input files on publish, and each table's metadata lists
the loads that produced its current rows. The catalog is built from those records.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tendermill.functions.text import trim_whitespace
from tendermill.operators.measures import AGGREGATE_INPUT_COLUMNS, MEASURES, Ratio
from tendermill.operators.reshape import (
    create_literal_df,
    unpivot_metrics,
    named,
    combine_by_keys,
    union_by_name,
)
from tendermill.schema import (
    DATE_PARTS,
    FACT_TABLE,
    FACT_SOURCE_COLUMNS,
    FLAG_COLUMNS,
    MODALITY_TABLE,
    SOURCE_COLUMNS,
    STAGING_TABLE,
    STATUS_TABLE,
    TABLE_SCHEMAS,
    UNIT_TABLE,
    UNKNOWN_STATUS,
    UNSPECIFIED,
    get_column_constraints,
)
from tendermill.sources.files import escape_glob
from tendermill.sources.warehouse import (
    SOURCE_CLEANED,
    SOURCE_EXPORT,
    SOURCE_CHANGE_FEED,
    Warehouse,
)

LINEAGE_TABLE = "lineage_catalog"
LINEAGE_FILES_TABLE = "lineage_files"
MEASURE_TABLE = "measures"

_LOAD_SOURCES = (SOURCE_EXPORT, SOURCE_CLEANED, SOURCE_CHANGE_FEED)
_LOAD_RECORD_SCHEMA = """
    id string, run_id string, job string, source string, files array<string>,
    rules struct<amount_limit: double, other_date_formats: array<string>, collation: string>
"""

# A node in the lineage graph: (table name, column name).
LineageNode = tuple[str, str]


@dataclass(frozen=True)
class Derivation:
    """A column's transformation rule and its direct upstream columns."""

    rule: str
    inputs: tuple[LineageNode, ...] = ()


def _build_staging_derivation(column: str, source: str, rules: Mapping) -> Derivation:
    """Build the derivation of a staging column for the given source type and cleaning rules."""
    is_cleaned = source == SOURCE_CLEANED
    if column in DATE_PARTS and not is_cleaned:
        date_node = (STAGING_TABLE, "fecha_publicacion")
        return Derivation(f"{column.removeprefix('pub_')} of the date", (date_node,))
    limit = (
        f"{rules['amount_limit']:,.0f}" if rules.get("amount_limit") else "the limit"
    )
    filter_rule = "" if is_cleaned else f", keep rows from 0 up to {limit}"
    date_formats = rules.get("other_date_formats") or ()
    cast_rules = {
        "monto_estimado": f"read as a number{filter_rule}, round to cents",
        "fecha_publicacion": " or ".join(["read as a date", *date_formats]),
        **dict.fromkeys(
            ["codigo_unidad_compra", *DATE_PARTS], "read as a whole number"
        ),
        **dict.fromkeys(
            FLAG_COLUMNS, f"read as {'true or false' if is_cleaned else 'yes or no'}"
        ),
    }
    steps = {
        SOURCE_EXPORT: ["trim"],
        SOURCE_CHANGE_FEED: ["take the newest change", "trim"],
    }.get(source, [])
    steps.append(cast_rules.get(column, "missing words to null"))
    if max_length := get_column_constraints(STAGING_TABLE, "max_length").get(column):
        steps.append(f"refuse rows over {max_length} characters")
    return Derivation(", ".join(steps), ((source, column),))


def _iter_staging_derivations(
    loads: Sequence[Row],
) -> Iterator[tuple[LineageNode, Derivation]]:
    """Yield each staging column's derivation, combined across all ingestion loads.

    Falls back to the full refresh derivation if no ingestion load is recorded.
    """
    configs = [
        (load.source, load.rules.asDict())
        for load in loads
        if load.source in _LOAD_SOURCES
    ]
    for column in (*SOURCE_COLUMNS, *DATE_PARTS):
        derivations = [
            _build_staging_derivation(column, *config)
            for config in configs or [(SOURCE_EXPORT, {})]
        ]
        rule = " | ".join(dict.fromkeys(derivation.rule for derivation in derivations))
        inputs = dict.fromkeys(
            node for derivation in derivations for node in derivation.inputs
        )
        yield (STAGING_TABLE, column), Derivation(rule, tuple(inputs))


def _iter_star_derivations(
    loads: Sequence[Row],
) -> Iterator[tuple[LineageNode, Derivation]]:
    collations = dict.fromkeys(filter(None, (load.rules.collation for load in loads)))
    surrogate_key_rule = " under ".join(["one surrogate key per member", *collations])
    fill_rule = f"null or empty to '{UNSPECIFIED}'"
    attributes = {
        (UNIT_TABLE, "unit_code"): (
            "one member per non-null code",
            "codigo_unidad_compra",
        ),
        (UNIT_TABLE, "unit_name"): (
            f"null to '{UNSPECIFIED}', greatest per unit",
            "unidad_compra",
        ),
        (MODALITY_TABLE, "modality_name"): (fill_rule, "modalidad"),
        (MODALITY_TABLE, "exception_type"): (fill_rule, "tipo_excepcion"),
        (STATUS_TABLE, "status_name"): (
            f"null to '{UNKNOWN_STATUS}'",
            "estado_proceso",
        ),
    }
    for node, (rule, source) in attributes.items():
        yield node, Derivation(rule, ((STAGING_TABLE, source),))
    for key, table in get_column_constraints(FACT_TABLE, "key_of").items():
        natural_key = tuple(
            node for node in attributes if node[0] == table and node[1] != "unit_name"
        )
        yield (table, key), Derivation(surrogate_key_rule, natural_key)
        yield (FACT_TABLE, key), Derivation("look up the row's member", ((table, key),))
    yield (FACT_TABLE, "fact_id"), Derivation("one generated id per row")
    for column, source in FACT_SOURCE_COLUMNS.items():
        yield (FACT_TABLE, column), Derivation("copy", ((STAGING_TABLE, source),))


def _iter_measure_derivations() -> Iterator[tuple[LineageNode, Derivation]]:
    for name, measure in MEASURES.items():
        if isinstance(measure, Ratio):
            operands = (measure.numerator, measure.denominator)
            rule = " over ".join(operands)
            inputs = [(MEASURE_TABLE, operand) for operand in operands]
        else:
            columns = [
                AGGREGATE_INPUT_COLUMNS.get(measure.aggregate, "fact_id"),
                *measure.where,
            ]
            conditions = "".join(
                f" with {column} = {value}" for column, value in measure.where.items()
            )
            rule = measure.aggregate + conditions
            inputs = [(FACT_TABLE, column) for column in columns]
        yield (MEASURE_TABLE, name), Derivation(rule, tuple(inputs))


def build_lineage_graph(loads: Sequence[Row] = ()) -> dict[LineageNode, Derivation]:
    """Map each column and measure to its derivation for the given loads."""
    return dict(
        [
            *_iter_staging_derivations(loads),
            *_iter_star_derivations(loads),
            *_iter_measure_derivations(),
        ]
    )


def get_upstream_nodes(
    node: LineageNode, graph: Mapping[LineageNode, Derivation]
) -> list[LineageNode]:
    """Return a node and all its upstream nodes in topological order, starting from the source."""
    inputs = graph[node].inputs if node in graph else ()
    ancestors = (
        ancestor for parent in inputs for ancestor in get_upstream_nodes(parent, graph)
    )
    return list(dict.fromkeys([*ancestors, node]))


def _iter_catalog_entries(
    table: str, loads: Sequence[Row], run_id: str | None
) -> Iterator[dict]:
    """Yield a catalog entry per column of a table. The fact table also includes the measures."""
    graph = build_lineage_graph(loads)
    for node, derivation in graph.items():
        if node[0] == table or (node[0], table) == (MEASURE_TABLE, FACT_TABLE):
            upstream = get_upstream_nodes(node, graph)
            sources = dict.fromkeys(
                column for dataset, column in upstream if dataset in _LOAD_SOURCES
            )
            rules = dict.fromkeys(
                graph[step].rule for step in upstream if step in graph
            )
            yield {
                "table_name": node[0],
                "column_name": node[1],
                "inputs": ", ".join(map(".".join, derivation.inputs)),
                "source_columns": ", ".join(sources),
                "rules": "; ".join(rules),
                "jobs": ", ".join(dict.fromkeys(load.job for load in loads)) or None,
                "run_id": run_id,
                "stored_table": table,
                "stored_column": node[1] if node[0] == table else "fact_id",
            }


def _profile_table_columns(df: DataFrame, table: str) -> DataFrame:
    """Return each column's non-null count, with the table's row count and file fingerprint.

    ``df`` must be read from a file-based table.
    """
    file_metadata = F.struct(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    non_null_counts = {name: F.count(name) for name in df.columns}
    per_file_df = df.groupBy(file_metadata.alias("_file")).agg(
        *named(table_rows=F.count("*"), **non_null_counts)
    )
    return per_file_df.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("table_rows", *non_null_counts)
        ),
        F.hex(F.bit_xor(F.xxhash64("_file"))).alias("fingerprint"),
    ).select(
        F.lit(table).alias("stored_table"),
        unpivot_metrics(
            "stored_column",
            "filled_rows",
            {name: F.col(name) for name in non_null_counts},
        ),
        *("table_rows", "fingerprint"),
    )


def _files(
    warehouse: Warehouse, loads_df: DataFrame, table_metadata: Mapping[str, dict]
) -> DataFrame:
    """List each table's load input files (role ``source``) and data files (role ``table``)."""
    file_dfs = []
    for name, metadata in table_metadata.items():
        table_column = F.lit(name).alias("table_name")
        table_loads_df = loads_df.where(F.col("id").isin(metadata.get("loads", [])))
        source_file_columns = named(role=F.lit("source"), file=F.explode("files"))
        data_file_columns = named(
            role=F.lit("table"), file=F.col("_metadata.file_path")
        )
        file_dfs.append(
            table_loads_df.select(table_column, *source_file_columns, "job", "run_id")
        )
        file_dfs.append(warehouse[name].select(table_column, *data_file_columns))
    return union_by_name(file_dfs).distinct()


def _count_rows_in_export(warehouse: Warehouse, export_df: DataFrame) -> DataFrame:
    """Count the staging and fact rows whose process code appears in the export."""
    code_columns = {STAGING_TABLE: "codigo_proceso", FACT_TABLE: "process_code"}
    code_dfs = [
        warehouse[name].select(*named(code=F.col(column), side=F.lit(name)))
        for name, column in code_columns.items()
    ]
    code_dfs.append(
        export_df.select(
            *named(code=trim_whitespace("codigo_proceso"), side=F.lit(SOURCE_EXPORT))
        )
    )
    counts = {
        side: F.count_if(F.col("side") == side)
        for side in (*code_columns, SOURCE_EXPORT)
    }
    matched_df = (
        union_by_name(code_dfs)
        .dropna()
        .groupBy("code")
        .agg(*named(**counts))
        .where(f"{SOURCE_EXPORT} > 0")
    )
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in code_columns}
    return matched_df.select(unpivot_metrics("stored_table", "rows_in_export", totals))


def record_lineage(
    warehouse: Warehouse,
    export_df: DataFrame | None = None,
    target: Warehouse | None = None,
) -> DataFrame:
    """Publish and return the lineage catalog, with one row per warehouse column and measure.

    Each row lists the direct ``inputs``, the ``source_columns``, the transformation ``rules``, the
    ``jobs`` that loaded the table, the ``run_id`` that last published it, and its file and row
    counts. Measures report the fact table's values. All file paths go to a companion table.

    A table with no recorded loads has no jobs or source files, reports the default rules and is
    identified by a fingerprint of its files. In that case, ``rows_in_export`` shows how many of its
    rows match ``export_df`` by process code. Both tables are written to ``target``, if given.
    """
    spark = warehouse.spark
    target = target or warehouse
    warehouse.require_ready()
    table_metadata = {
        name: warehouse.table(name).description() for name in TABLE_SCHEMAS
    }
    load_ids = {
        load_id
        for metadata in table_metadata.values()
        for load_id in metadata.get("loads", [])
    }
    load_paths = [
        escape_glob((warehouse.load_records / load_id).path) for load_id in load_ids
    ]
    loads_df = spark.read.schema(_LOAD_RECORD_SCHEMA).json(load_paths)
    loads = {load.id: load for load in loads_df.drop("files").distinct().collect()}
    entries = [
        entry
        for name, metadata in table_metadata.items()
        for entry in _iter_catalog_entries(
            name,
            [loads[load_id] for load_id in metadata.get("loads", [])],
            metadata.get("run_id"),
        )
    ]
    entries_df = create_literal_df(
        spark, entries, ", ".join(f"{key} string" for key in entries[0])
    )

    drafts = target.draft(
        {LINEAGE_FILES_TABLE: _files(warehouse, loads_df, table_metadata)}
    )
    files_df = target.table(LINEAGE_FILES_TABLE).preview(drafts[LINEAGE_FILES_TABLE])
    file_counts = {
        f"{role}_files": F.count_if(F.col("role") == role)
        for role in ("source", "table")
    }
    metric_dfs = [
        files_df.groupBy(F.col("table_name").alias("stored_table")).agg(
            *named(**file_counts)
        )
    ]
    if export_df is not None:
        metric_dfs.append(_count_rows_in_export(warehouse, export_df))
    join_keys = ["stored_table", "stored_column"]
    profile_df = union_by_name(
        _profile_table_columns(warehouse[name], name) for name in TABLE_SCHEMAS
    )
    catalog_df = (
        entries_df.join(profile_df, join_keys, "left")
        .join(combine_by_keys(metric_dfs, ["stored_table"]), "stored_table", "left")
        .withColumn(
            "run_id", F.coalesce("run_id", F.concat(F.lit("files-"), "fingerprint"))
        )
        .fillna(0, list(file_counts))
    )
    target.publish(
        drafts
        | target.draft({LINEAGE_TABLE: catalog_df.drop(*join_keys, "fingerprint")})
    )
    return target[LINEAGE_TABLE]
