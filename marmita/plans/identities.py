"""Identity resolution: link records from different systems that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from marmita.functions.text import normalize_identifier, render
from marmita.operators.components import connected_components
from marmita.operators.joins import lookup
from marmita.operators.shaping import union_with_source
from marmita.sources.tables import Tables
from marmita.workspace import materialize


def cluster_identities(tables: Tables) -> DataFrame:
    """Cluster records that are transitively connected by shared CPFs or phone numbers.

    Each record, keyed by ``table_name`` and ``seq``, gets its cluster's minimum record key and size. There is
    no pairwise comparison: records with the same CPF form one node, and each phone number links its CPFs
    to their minimum, so only the few numbers shared by several people add edges to the graph.
    """
    match_keys = normalize_identifier("cpf").alias("cpf"), normalize_identifier(
        "phone_number"
    ).alias("phone")
    records = union_with_source(
        {name: df.select("seq", *match_keys) for name, df in tables.items()}
    )
    min_cpf_by_phone = (
        records.dropna().groupBy("phone").agg(F.min("cpf").alias("phone_cpf"))
    )
    node_id = coalesce(
        "cpf", "phone_cpf", render("phone {phone}"), render("record {table_name} {seq}")
    )
    nodes = lookup(records, min_cpf_by_phone, "phone").select(
        "table_name", "seq", node_id.alias("node"), "phone_cpf"
    )
    nodes = materialize(nodes, "identities")

    components = connected_components(nodes.select("node", "phone_cpf").dropna())
    members = lookup(nodes, components, "node").selectExpr(
        "table_name", "seq", "coalesce(component, node) AS cluster"
    )
    min_record_key = F.min(struct("table_name", "seq"))
    clusters = members.groupBy("cluster").agg(
        min_record_key.alias("least"), count("*").alias("cluster_size")
    )
    return lookup(members, materialize(clusters, "clusters"), "cluster").selectExpr(
        "table_name",
        "seq",
        "least.table_name AS cluster_table",
        "least.seq AS cluster_seq",
        "cluster_size",
    )
