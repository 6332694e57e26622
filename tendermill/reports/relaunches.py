"""Detection of procurements relaunched under new process codes, based on shared notice URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import null_if_empty
from tendermill.operators.cleaning import trim_text
from tendermill.operators.components import linked_groups
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.repeats import filter_duplicate_candidates
from tendermill.operators.reshape import named


def cluster_process_codes(raw: DataFrame) -> DataFrame:
    """Cluster process codes by shared URL, returning each with its cluster's minimum code and size."""
    edges = trim_text(raw.select("codigo_proceso", "url")).select(
        *named(process_code=null_if_empty("codigo_proceso"), url=null_if_empty("url"))
    )
    components = linked_groups(
        filter_duplicate_candidates(edges, "url"), "process_code", "url"
    )
    cluster_stats = components.groupBy("group").agg(
        *named(least=F.min("process_code"), size=F.count("*"))
    )
    codes = edges.select("process_code").distinct().dropna()
    cluster_members = join_lookup_table(components, cluster_stats, ["group"])
    return codes.join(cluster_members, "process_code", "left").select(
        "process_code",
        *named(
            cluster_code=F.coalesce("least", "process_code"),
            cluster_size=F.coalesce("size", F.lit(1)),
        )
    )
