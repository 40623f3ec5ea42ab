"""Group sites into customers using the tenant hierarchy and the CRM mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.operators.components import connected_components
from backsight.operators.joins import prepare_for_skew_join
from backsight.plans.shopfloor.hierarchy import deduplicate_mapping, flatten_hierarchy
from backsight.sources.scratch import stage
from backsight.sources.warehouse import Warehouse


def group_sites(org_units: DataFrame, crm_mapping: DataFrame) -> DataFrame:
    """Label each site with the minimum site id and the site count of its connected component.

    Sites under the same top-level tenant are collapsed into one node first. Tenants that share a CRM
    account are each linked to the one with the lowest id, rather than pairwise.
    """
    sites = flatten_hierarchy(org_units).selectExpr(
        "site_id", "coalesce(company_id, account_id, site_id) AS node"
    )
    sites = stage(sites, "site-tenants")
    tenants = (
        sites.join(deduplicate_mapping(crm_mapping), "site_id")
        .select("node", "crm_account_id")
        .distinct()
    )
    anchors = tenants.groupBy("crm_account_id").agg(F.min("node").alias("anchor"))
    components = connected_components(
        tenants.join(prepare_for_skew_join(anchors), "crm_account_id"), "node", "anchor"
    )

    members = sites.join(components, "node", "left").selectExpr(
        "site_id", "coalesce(component, node) AS component"
    )
    groups = members.groupBy("component").agg(
        F.min("site_id").alias("group_id"), F.count("*").alias("group_sites")
    )
    return members.join(prepare_for_skew_join(groups), "component").select(
        "site_id", "group_id", "group_sites"
    )


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that are transitively linked by a shared tenant account, company or CRM account."""
    tables = Warehouse(spark, data_dir)
    return group_sites(tables["org_units"], tables["crm_mapping"])
