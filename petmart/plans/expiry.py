"""Removing the personal data of people who have long stopped buying.

A person is all customer members that ``analysis.people_of`` joins.  They expire when their
latest dated sale lies ``EXPIRE_DAYS`` or more before the latest sale of the table; people
without dated sales stay.  Their sales stay too, but lose the customer attributes and the
source customer id, so figures by product, store, supplier and month do not change.  A second
run finds nobody new.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.layout import RawLayout
from petmart.operators.lookup import tuple_digest
from petmart.plans.analysis import people_of
from petmart.plans.mart import stored_reports, write_star
from petmart.plans.publish import publish_all
from petmart.plans.staging import stage_typed
from petmart.plans.star import Star
from petmart.runtime import materialize, scratch_path, temporary_copies
from petmart.sources.inputs import read_input, read_layout
from petmart.sources.tables import TableStore

EXPIRE_DAYS = 730
CUSTOMER_ID = "sale_customer_id"

log = logging.getLogger(__name__)


def expired_members(star: Star, days: int = EXPIRE_DAYS) -> DataFrame:
    """(person_key, digest, sales) of every customer member of an expired person."""
    facts = star.fact(["customers"], sale_key=False)
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    sales = facts.groupBy("customer_key", CUSTOMER_ID).agg(F.max(day).alias("last_day"), F.count(F.lit(1)).alias("sales"))
    sales = materialize(sales, "customer-sales")
    members = sales.groupBy("customer_key").agg(F.max("last_day").alias("last_day"), F.sum("sales").alias("sales"))
    members = materialize(members.join(people_of(star, sales), "customer_key"), "member-sales")
    latest = members.agg(F.max("last_day").alias("latest"))  # one row
    people = members.groupBy("person_key").agg(F.max("last_day").alias("last_day")).join(F.broadcast(latest))
    expired = people.where(F.col("last_day") <= F.date_sub("latest", days)).select("person_key")

    types = star.layout.types_of("customers")
    named = star.dimension("customers").where(F.coalesce(*[F.col(c).cast("string") for c in types]).isNotNull())
    digests = named.select("customer_key", tuple_digest(types).alias("digest"))
    return members.join(expired, "person_key", "left_semi").join(digests, "customer_key").select("person_key", "digest", "sales")


def clear_members(raw: DataFrame, layout: RawLayout, members: DataFrame) -> DataFrame:
    """The raw rows, without customer attributes and source customer id where ``members`` holds their member."""
    whole = raw.select("*", F.struct(*raw.columns).alias("raw"))
    rows = stage_typed(whole, layout, keep=["raw"]).select("raw", tuple_digest(layout.types_of("customers")).alias("digest"))
    rows = rows.join(members.select("digest", F.lit(True).alias("expired")), "digest", "left")
    personal = {*layout.dim_columns["customers"], CUSTOMER_ID}
    kept = F.col("expired").isNull()
    return rows.select([F.when(kept, F.col(f"raw.{c}")).alias(c) if c in personal else F.col(f"raw.{c}") for c in raw.columns])


def expire_customers(store: TableStore, raw: DataFrame, layout: RawLayout, days: int = EXPIRE_DAYS) -> tuple[int, int]:
    """Write raw table, star and reports without the data of expired people; returns people and rows cleared.

    ``store`` must be new: it then holds no earlier version with the removed data.  Once this
    returns, readers can move to it and the old store can be deleted as a whole.  Working
    copies are deleted here, also after a failure.
    """
    if store.read_all("raw_sales") is not None:
        raise ValueError(f"{store.root} has earlier versions of the raw table, which would keep the removed data")
    with temporary_copies(raw.sparkSession):
        members = materialize(expired_members(Star(raw, layout), days), "expired-members")
        store.write({"raw_sales": clear_members(raw, layout, members)}, expected={"raw_sales": raw.count()})
        people, rows = members.agg(F.count_distinct("person_key"), F.coalesce(F.sum("sales"), F.lit(0))).first()
    write_star(store, store.read("raw_sales"), layout)
    publish_all(store, stored_reports(store))
    log.info("%d people expired, %d sales rows cleared", people, rows)
    return people, rows


# Jobs over the tables of a folder.


def expire_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """The new raw table after removing the data of people who stopped buying two years ago."""
    store, layout = TableStore(spark, scratch_path(spark, "expired")), read_layout(spark, folder)
    expire_customers(store, read_input(spark, folder, "raw_sales"), layout)
    return store.read("raw_sales").select(*layout.columns)
