"""A plain SQL report that depends only on registered table names, as an SQL client would."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.functions.text import quote_identifier

_VOLUME_BY_MEMBERS_SQL = """
    SELECT
        unit_code, modality_name, status_name,
        count(*) AS fact_rows,
        count(DISTINCT process_code) AS processes,
        CAST(sum(estimated_amount) FILTER (WHERE currency = 'DOP') AS decimal(38, 2)) AS dop_total
    FROM {database}.fact_procurement
    LEFT JOIN {database}.dim_purchasing_unit USING (unit_key)
    LEFT JOIN {database}.dim_modality USING (modality_key)
    LEFT JOIN {database}.dim_process_status USING (status_key)
    GROUP BY unit_code, modality_name, status_name
"""


def query_volume_by_members(spark: SparkSession, database: str) -> DataFrame:
    """Query the fact row count, process count and DOP total by unit, modality and status."""
    return spark.sql(_VOLUME_BY_MEMBERS_SQL.format(database=quote_identifier(database)))
