"""Site hierarchy (site, tenant account, company) and site-to-CRM-account mapping."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backsight.functions.dates import timestamp_ntz_lit
from backsight.sources.warehouse import Tables


def get_site_ids(units: DataFrame) -> DataFrame:
    """Return the `site_id` of every site."""
    return _select_level(units, "site").select("site_id")


def get_site_names(units: DataFrame) -> DataFrame:
    """Return the `site_id` and `site_name` of every site."""
    return _select_level(units, "site").drop("parent_id")


def filter_known_sites(df: DataFrame, units: DataFrame) -> DataFrame:
    """Keep rows whose `site_id` matches an existing site."""
    return df.join(get_site_ids(units), "site_id", "left_semi")


def with_site_known(df: DataFrame, units: DataFrame) -> DataFrame:
    """Add a `site_known` flag indicating whether `site_id` matches an existing site."""
    sites = get_site_ids(units).withColumn("site_known", F.lit(True))
    return df.join(sites, "site_id", "left").fillna(False, ["site_known"])


def flatten_hierarchy(units: DataFrame) -> DataFrame:
    """Return each site with its account and company, which are null if the parent is missing or of the wrong kind."""
    companies = _select_level(units, "company").drop("parent_id")
    accounts = (
        _select_level(units, "account")
        .join(companies, F.expr("parent_id = company_id"), "left")
        .drop("parent_id")
    )
    sites = _select_level(units, "site").join(
        accounts, F.expr("parent_id = account_id"), "left"
    )
    return sites.select(
        "site_name",
        "account_name",
        "company_name",
        "company_id",
        "account_id",
        "site_id",
    )


def get_units_as_of(units: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the units by reverting changes loaded after `as_of`.

    A unit is excluded if all its 'added' rows were loaded later. If it moved later, it gets the first such move's old parent.
    """
    is_later = F.col("loaded_at") > timestamp_ntz_lit(as_of)
    change_type = F.col("change_type")
    rollbacks = changes.groupBy("unit_id").agg(
        F.bool_and(F.when(change_type == "added", is_later)).alias("absent"),
        F.min(
            F.when(
                is_later & (change_type == "moved"),
                F.struct("loaded_at", "change_id", "old_parent_id"),
            )
        ).alias("move"),
    )
    existing_units = units.join(rollbacks, "unit_id", "left").where(
        "absent IS NOT TRUE"
    )
    parent_id = F.expr("IF(move IS NULL, parent_id, move.old_parent_id)")
    return existing_units.withColumn("parent_id", parent_id).select(units.columns)


def deduplicate_mapping(mapping: DataFrame) -> DataFrame:
    """Return distinct (`site_id`, `crm_account_id`) pairs, dropping those that contain a null."""
    return mapping.select("site_id", "crm_account_id").dropna().distinct()


def get_account_sites(tables: Tables) -> DataFrame:
    """Return the deduplicated CRM mapping, restricted to existing sites."""
    return filter_known_sites(
        deduplicate_mapping(tables["crm_mapping"]), tables["org_units"]
    )


def _select_level(units: DataFrame, kind: str) -> DataFrame:
    return units.where(F.col("kind") == kind).selectExpr(
        f"unit_id AS {kind}_id", f"name AS {kind}_name", "parent_id"
    )
