"""What is known of buyers: retention by month of first sale, products bought by the same people,
and who of another shop's customers is already ours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petmart.operators.aggregate import merged_measures, orders_count, partial_sales, total_amount
from petmart.operators.linkage import link_records
from petmart.plans.staging import stage_typed
from petmart.runtime import materialize
from petmart.sources.inputs import read_input, read_layout

TOGETHER = 10
LARGEST = 10  # buyers with the most products, whose baskets are not paired
BASKET_PART = 500  # products of one buyer that a task pairs with the buyer's others


def retention(staged: DataFrame) -> DataFrame:
    """Buyers by the month of their first sale and the months after it in which they bought again.

    Sales are summed by buyer and month first, so a buyer has one row a month however much they buy.
    """
    dated = staged.where("sale_customer_id is not null and sale_date is not null")
    monthly = partial_sales(dated.withColumn("month", F.trunc("sale_date", "month")), ["sale_customer_id", "month"])
    first = F.min("month").over(Window.partitionBy("sale_customer_id"))
    since = F.expr("(year(month) - year(first_month)) * 12 + month(month) - month(first_month)")
    grouped = monthly.withColumn("first_month", first).groupBy("first_month", since.alias("months_since"))
    cohorts = grouped.agg(F.count(F.lit(1)).alias("active_buyers"), *merged_measures())
    new_buyers = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("first_month"))
    return cohorts.select(
        "first_month", "months_since", new_buyers.alias("new_buyers"), "active_buyers",
        orders_count().alias("orders_count"), total_amount().alias("total_spent"),
    )


def bought_together(staged: DataFrame, k: int = TOGETHER) -> DataFrame:
    """The ``k`` products whose buyers are most alike for each product, by shared buyers over all buyers of either.

    The pairs within a basket grow with the square of its size, so the ``LARGEST`` buyers with the
    most products, who may have bought nearly everything, form none.  Each product carries a mask
    of them instead.  Pairs from the other baskets add the large buyers that both masks hold;
    ``_alike_by_mask`` finds the pairs that only large buyers share.  The baskets of others are
    paired in parts.
    """
    bought = staged.select(F.col("sale_customer_id").alias("buyer"), F.col("sale_product_id").alias("product"))
    bought = materialize(bought.where("buyer is not null and product is not null").distinct(), "baskets")
    sizes = bought.groupBy("buyer").agg(F.count(F.lit(1)).alias("size"))
    order = Window.orderBy(F.col("size").desc(), "buyer")
    largest = sizes.orderBy(F.col("size").desc(), "buyer").limit(LARGEST)  # the window below sees these few rows only
    largest = materialize(largest.select("buyer", F.pow(F.lit(2), F.row_number().over(order) - 1).cast("int").alias("bit")), "largest-buyers")
    marked = bought.join(F.broadcast(largest), "buyer", "left")
    products = marked.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum("bit"), F.lit(0)).cast("int").alias("mask"))
    products = materialize(products, "product-buyers")

    others = marked.where("bit is null").select("buyer", "product").join(sizes, "buyer").join(products, "product")
    others = others.withColumn("parts", F.ceil(F.col("size") / BASKET_PART).cast("int"))
    item = F.struct("product", "buyers", "mask")
    one = others.select("buyer", item.alias("a"), F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"))
    two = others.select("buyer", item.alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shared = one.join(two, ["buyer", "part"]).where("a.product < b.product").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    pairs = shared.withColumn("shared_buyers", F.expr("shared + bit_count(a.mask & b.mask)")).where("shared_buyers > 1")
    both = [F.struct(F.col(x).alias("one"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    directed = pairs.select(F.inline(F.array(*both)), "shared_buyers")
    directed = directed.selectExpr("one.product sale_product_id", "one.buyers own", "other.product other_product_id", "other.buyers others", "shared_buyers")

    every = directed.union(_alike_by_mask(products, k)).groupBy("sale_product_id", "other_product_id", "own", "others")
    every = every.agg(F.max("shared_buyers").alias("shared_buyers"))
    every = every.withColumn("similarity", F.expr("shared_buyers / (own + others - shared_buyers)"))
    nearest = Window.partitionBy("sale_product_id").orderBy(F.col("similarity").desc(), "other_product_id")
    ranked = every.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= k)
    return ranked.select("sale_product_id", "position", "other_product_id", "shared_buyers", "similarity")


def _alike_by_mask(products: DataFrame, k: int) -> DataFrame:
    """(sale_product_id, own, other_product_id, others, shared_buyers): for each product the ``k`` best by large buyers alone.

    Among products that share equally many large buyers with a given one, those with the fewest
    buyers are most alike.  So each mask needs only the first few products of every other mask.
    If such a pair shares other buyers too, it is also among the pairs of their baskets, with the
    full number, and can only rank higher.
    """
    marked = products.where("bit_count(mask) > 1")
    few = Window.partitionBy("mask").orderBy("buyers", "product")
    first = marked.withColumn("at", F.row_number().over(few)).where(F.col("at") <= k + 1)  # one of them may be the product itself
    first = first.select(F.col("product").alias("other"), F.col("buyers").alias("others"), F.col("mask").alias("other_mask"))
    masks = marked.select("mask").distinct()  # fewer than 2 to the power LARGEST
    met = masks.join(F.broadcast(first), F.expr("bit_count(mask & other_mask) > 1")).withColumn("shared_buyers", F.expr("bit_count(mask & other_mask)"))
    best = Window.partitionBy("mask", "shared_buyers").orderBy("others", "other")
    met = met.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
    pairs = marked.join(met, "mask").where("product != other")
    return pairs.select("product", F.col("buyers").alias("own"), "other", "others", F.col("shared_buyers").cast("long"))


def match_customers(listed: DataFrame, customers: DataFrame, key: str = "sale_customer_id") -> DataFrame:
    """Every ``key`` of another shop's customer list with the ``customer_key`` of the same person, or NULL.

    The list has the columns of the customers dimension but its key and e-mail.
    """
    columns = [c for c in customers.columns if c not in ("customer_key", "customer_email")]
    names = ("customer_first_name", "customer_last_name")
    return link_records(listed, customers, key, "customer_key", columns, names, ["customer_postal_code", "customer_pet_name"])


# Jobs over the tables of a folder.


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_typed(read_input(spark, folder, "raw_sales"), read_layout(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers won in each month come back in later months, and what they spend."""
    return retention(_staged(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the ten others most typically bought by the same customers."""
    return bought_together(_staged(spark, folder))
