"""Customer accounts of the same person, linked by the e-mail addresses they have used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components


def customer_identities(raw_customers: DataFrame) -> DataFrame:
    """person_id (smallest customer_id of the person) and number of accounts for every customer_id.

    Takes all versions of the customer rows: two accounts are linked if they
    ever held the same address, compared in lower case and without white
    space at its ends, and links chain. Missing and empty addresses link
    nobody. Each address links its accounts to the smallest of them, so an
    address that very many accounts share gives one link per account, and
    accounts with an address of their own are never part of the search.
    """
    address = F.regexp_replace(F.lower("email"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    held = raw_customers.select("customer_id", address.alias("address")).where("address <> ''").distinct()
    shared = held.groupBy("address").agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")).where("a <> last").select("address", "a")
    edges = held.join(shared, "address").select("a", F.col("customer_id").alias("b"))
    below = connected_components(edges)
    sizes = below.groupBy("root").agg((F.count("*") + 1).alias("accounts"))
    persons = stored(below.join(sizes, "root").select(F.col("node").alias("customer_id"), F.col("root").alias("person_id"), "accounts")
                     .unionByName(sizes.select(F.col("root").alias("customer_id"), F.col("root").alias("person_id"), "accounts")))
    return raw_customers.select("customer_id").distinct().join(persons, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))


# Spreads the smallest account over shared addresses until nothing changes.
CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, regexp_replace(lower(email), '^\\s+|\\s+$', '', 'g') AS address
  FROM raw_customers WHERE email IS NOT NULL),
links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM held a JOIN held b ON a.address = b.address AND a.address <> ''),
reach AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM raw_customers
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reach GROUP BY a
"""
