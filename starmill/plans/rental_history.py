"""What happens to copies, films and customers of the rental stores over time:
how long copies wait for their next rental, which films share renters, the
account statement of each customer, and why the sales star holds less revenue
than the payments it was built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.time import whole_days_between
from starmill.operators.windows import nearest_value, running_sum_rows
from starmill.plans.rental import MONEY
from starmill.sources.tables import read_tables

DAY_MICROS = 86_400_000_000


def film_rental_gaps(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Days that copies of a film wait between a return and their next rental,
    per film and store: how often, on average, least and most.

    The next rental of a copy is the earliest one at or after the return, other
    than the returned one itself; loans of a copy may overlap. Rentals and
    returns are first counted per copy and moment, then each moment looks for
    the next one with a rental, week by week, so a copy with very many rentals
    is spread over tasks. A return before its own rental does not count.
    """
    moment = lambda time, starts, returns, at_once: rental.select(
        "inventory_id", F.col(time).alias("moment"), F.lit(starts).alias("starts"),
        returns.alias("returns"), at_once.alias("at_once"))
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    none = F.lit(0)
    begun = moment("rental_date", 1, none, none)
    ended = moment("return_date", 0, flag(F.col("return_date") > F.col("rental_date")),
                   flag(F.col("return_date") == F.col("rental_date"))).where("returns + at_once > 0")
    moments = (begun.unionByName(ended).groupBy("inventory_id", "moment")
               .agg(*[F.sum(c).alias(c) for c in ("starts", "returns", "at_once")])
               .withColumn("start", F.when(F.col("starts") > 0, F.col("moment"))))
    waits = nearest_value(moments, ["inventory_id"], "moment", "start", "next_start",
                          F.date_trunc("week", "moment"), later=True)
    # A rental returned at the moment it began is itself one of the starts there.
    until = lambda own: F.when(F.col("starts") > own, F.col("moment")).otherwise(F.col("next_start"))
    gaps = (waits.select("inventory_id", "moment", F.inline(F.array(
                F.struct(F.col("returns").alias("n"), until(0).alias("until")),
                F.struct(F.col("at_once").alias("n"), until(1).alias("until")))))
            .where((F.col("n") > 0) & F.col("until").isNotNull())
            .withColumn("days", F.timestamp_diff("MICROSECOND", F.col("moment"), F.col("until")) / DAY_MICROS))
    per_copy = gaps.groupBy("inventory_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("days")).alias("days"),
        F.min("days").alias("shortest"), F.max("days").alias("longest"))
    return (per_copy.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .groupBy("film_id", "store_id").agg(
                F.sum("n").alias("gaps"), (F.sum("days") / F.sum("n")).alias("average_gap_days"),
                F.min("shortest").alias("shortest_gap_days"), F.max("longest").alias("longest_gap_days")))


FILMS_PER_PART = 500


def films_rented_together(rental: DataFrame, inventory: DataFrame, k: int = 10,
                          films_per_part: int = FILMS_PER_PART) -> DataFrame:
    """For each film the ``k`` other films that most of its renters also
    rented, with the number of customers they share (ties by lower film id).

    Each customer counts once per film. A customer's films are paired within
    the customer only; where there are more than ``films_per_part``, one side of
    the pairs is dealt to several tasks.
    """
    rented = (rental.select("customer_id", "inventory_id").distinct()
              .join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct())
    parts = rented.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / films_per_part).alias("parts"))
    dealt = rented.join(parts, "customer_id")
    one = dealt.select("customer_id", F.pmod(F.xxhash64("film_id"), "parts").alias("part"), F.col("film_id").alias("film"))
    all_parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    other = dealt.select("customer_id", all_parts.alias("part"), F.col("film_id").alias("other"))
    shared = (one.join(other, ["customer_id", "part"]).where(F.col("film") < F.col("other"))
              .groupBy("film", "other").agg(F.count(F.lit(1)).alias("customers")))
    both_ways = shared.select(F.inline(F.array(
        F.struct(F.col("film").alias("film_id"), F.col("other").alias("other_film_id"), "customers"),
        F.struct(F.col("other").alias("film_id"), F.col("film").alias("other_film_id"), "customers"))))
    best = Window.partitionBy("film_id").orderBy(F.col("customers").desc(), "other_film_id")
    return (both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                     .select("film_id", "rank", "other_film_id", "customers"))


# Entries of one moment in the order a statement lists them.
ENTRY_TYPES = ("rental", "late fee", "payment")


def customer_statements(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame) -> DataFrame:
    """Each customer's charges and payments in order, numbered, with the balance
    after each: the film's rate for a rental, one unit per whole day a returned
    copy was late, and payments as negative amounts. Rentals of unknown copies
    or films give no entries. Balances are summed week by week, so a customer
    with very many entries is spread over tasks."""
    entry = lambda order, time, amount: F.struct(
        F.lit(order).alias("entry_order"), F.col(time).alias("entry_time"), amount.cast(MONEY).alias("amount"))
    late = whole_days_between("rental_date", "return_date") - F.col("rental_duration")
    charges = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id")
               .select("customer_id", F.col("rental_id").alias("source_id"), F.inline(F.array_compact(F.array(
                   entry(0, "rental_date", F.col("rental_rate")), F.when(late > 0, entry(1, "return_date", late)))))))
    paid = payment.select("customer_id", F.col("payment_id").alias("source_id"), F.lit(2).alias("entry_order"),
                          F.col("payment_date").alias("entry_time"), (-F.col("amount")).cast(MONEY).alias("amount"))
    numbered = running_sum_rows(
        charges.unionByName(paid), ["customer_id"], ["entry_time", "entry_order", "source_id"],
        {"entry_no": F.lit(1).cast("bigint"), "balance": F.col("amount")}, F.date_trunc("week", "entry_time"))
    kind = F.element_at(F.array(*[F.lit(t) for t in ENTRY_TYPES]), F.col("entry_order") + 1)
    return numbered.select("customer_id", "entry_no", "entry_time", kind.alias("entry_type"), "source_id", "amount",
                           F.col("balance").cast(MONEY).alias("balance"))


def sales_reconciliation(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Month by month, what was paid, what the sales fact holds, and the two
    reasons for the difference: payments without a known rental and copy, and
    equal payments that the fact merges into one row. The three parts always
    add up to what was paid."""
    copies = (rental.select("rental_id", "inventory_id")
              .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
              .select("rental_id", "film_id", "store_id", F.lit(True).alias("matched")))
    day = F.to_date("payment_date").alias("day")
    facts = (payment.join(copies, "rental_id", "left")
             .groupBy(day, "customer_id", "film_id", "store_id", "amount", "matched").agg(F.count(F.lit(1)).alias("n")))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    matched, unmatched = F.col("matched").isNotNull(), F.col("matched").isNull()
    n, amount = F.col("n"), F.col("amount")
    counts = {"payments": n, "unmatched_payments": F.when(unmatched, n), "merged_payments": F.when(matched, n - 1)}
    sums = {"paid": n * amount, "loaded": F.when(matched, amount), "unmatched": F.when(unmatched, n * amount),
            "merged": F.when(matched, (n - 1) * amount)}
    return facts.groupBy(F.trunc("day", "month").alias("month")).agg(
        *[total(c).cast("bigint").alias(name) for name, c in counts.items()],
        *[total(c).cast(MONEY).alias(name) for name, c in sums.items()])


# ---------------------------------------------------------------------- jobs

def run_film_rental_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days copies of a film wait between a return and their next rental, per film and store."""
    return film_rental_gaps(*read_tables(spark, source_dir, "rental", "inventory"))


def run_films_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each film, the ten other films that most of its renters also rented."""
    return films_rented_together(*read_tables(spark, source_dir, "rental", "inventory"))


def run_customer_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account statement of every rental customer, with the balance after each entry."""
    return customer_statements(*read_tables(spark, source_dir, "rental", "inventory", "film", "payment"))


def run_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explain, month by month, why the sales star holds less revenue than its payments."""
    return sales_reconciliation(*read_tables(spark, source_dir, "payment", "rental", "inventory"))


# ------------------------------------------------------------ reference SQL

FILM_RENTAL_GAPS_SQL = """
WITH g AS (
  SELECT r.inventory_id, (SELECT min(o.rental_date) FROM rental o WHERE o.inventory_id = r.inventory_id
           AND o.rental_id <> r.rental_id AND o.rental_date >= r.return_date) - r.return_date AS gap
  FROM rental r WHERE r.return_date >= r.rental_date),
d AS (SELECT film_id, store_id, epoch_us(gap) / 86400000000 AS days FROM g JOIN inventory USING (inventory_id) WHERE gap IS NOT NULL)
SELECT film_id, store_id, count(*) AS gaps, avg(days) AS average_gap_days, min(days) AS shortest_gap_days,
       max(days) AS longest_gap_days FROM d GROUP BY 1, 2
"""

FILMS_RENTED_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)),
p AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS customers
      FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY customers DESC, other_film_id) AS rank FROM p)
SELECT film_id, CAST(rank AS INT) AS rank, other_film_id, customers FROM k WHERE rank <= 10
"""

CUSTOMER_STATEMENTS_SQL = """
WITH r AS (SELECT * FROM rental JOIN (SELECT inventory_id, film_id FROM inventory) USING (inventory_id)
           JOIN (SELECT film_id, rental_rate, rental_duration FROM film) USING (film_id)),
late AS (SELECT *, CAST(floor(epoch(return_date - rental_date) / 86400) AS BIGINT) - rental_duration AS days FROM r),
e AS (SELECT customer_id, rental_date AS entry_time, 0 AS kind, rental_id AS source_id, CAST(rental_rate AS DECIMAL(18,2)) AS amount FROM r
      UNION ALL SELECT customer_id, return_date, 1, rental_id, days FROM late WHERE days > 0
      UNION ALL SELECT customer_id, payment_date, 2, payment_id, -amount FROM payment)
SELECT customer_id, row_number() OVER w AS entry_no, entry_time, ['rental', 'late fee', 'payment'][kind + 1] AS entry_type,
       source_id, amount, sum(amount) OVER w AS balance
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY entry_time, kind, source_id ROWS UNBOUNDED PRECEDING)
"""

SALES_RECONCILIATION_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, CAST(payment_date AS DATE) AS day,
                  p.customer_id, amount, film_id, store_id, i.inventory_id IS NOT NULL AS matched
           FROM payment p LEFT JOIN rental r ON p.rental_id = r.rental_id LEFT JOIN inventory i ON r.inventory_id = i.inventory_id),
f AS (SELECT month, count(*) AS facts, sum(amount) AS loaded
      FROM (SELECT DISTINCT month, day, customer_id, film_id, store_id, amount FROM p WHERE matched) GROUP BY month),
a AS (SELECT month, count(*) AS payments, count(*) FILTER (NOT matched) AS unmatched_payments, sum(amount) AS paid,
             coalesce(sum(amount) FILTER (NOT matched), 0) AS unmatched FROM p GROUP BY month)
SELECT month, payments, unmatched_payments, payments - unmatched_payments - coalesce(facts, 0) AS merged_payments, paid,
       coalesce(loaded, 0) AS loaded, unmatched, paid - unmatched - coalesce(loaded, 0) AS merged
FROM a LEFT JOIN f USING (month)
"""
