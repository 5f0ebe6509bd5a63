"""Extracts of customer accounts, addresses and survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lower, trim, upper

from ladle.functions.ordering import asc_nulls_last
from ladle.functions.text import full_name
from ladle.operators.preferences import (
    count_active_answers,
    filter_active_answers,
    with_tag_text,
)
from ladle.operators.ranking import top_k
from ladle.operators.slicing import SlicedGroups
from ladle.sources.tables import Source, SourceTables


def account_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all accounts, validated against the declared schema."""
    return SourceTables(spark, source).read("customer_data")


def accounts_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts sorted by last name and first name, nulls last."""
    return account_list(spark, source).orderBy(
        *asc_nulls_last("last_name", "first_name", "customer_id")
    )


def lower_case_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's lowercased email, for matching against other lists."""
    return account_list(spark, source).select(
        "customer_id", lower("email").alias("email")
    )


def trimmed_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's names with leading and trailing spaces trimmed."""
    name_cols = [trim(name).alias(name) for name in ("first_name", "last_name")]
    return account_list(spark, source).select("customer_id", *name_cols)


def full_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's full name as shown in reports; null if either part is null."""
    name = full_name("first_name", "last_name")
    return account_list(spark, source).select(
        "customer_id", name.alias("customer_name")
    )


def named_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join addresses to accounts, adding the account's names and email."""
    return _read_addresses(spark, source).join(
        account_list(spark, source), "customer_id"
    )


def label_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return each address's city and state in uppercase, as on a shipping label."""
    location_cols = [
        upper(name).alias(name) for name in ("customer_city", "customer_state")
    ]
    return _read_addresses(spark, source).select("address_id", *location_cols)


def numbered_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's addresses by address ID. Null customer IDs form one group."""
    addresses = _read_addresses(spark, source)
    by_customer = SlicedGroups(addresses, ["customer_id"], ["address_id"])
    return by_customer.number(addresses, "address_number")


def second_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's second address by address ID, if there is one."""
    addresses = _read_addresses(spark, source).dropna(subset="customer_id")
    return (
        top_k(addresses, ["customer_id"], ["address_id"], 2)
        .filter(col("rank") == 2)
        .drop("rank")
    )


def address_count_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of customers by number of addresses."""
    addresses = _read_addresses(spark, source).dropna(subset="customer_id")
    counts = addresses.groupBy("customer_id").agg(count("*").alias("addresses"))
    return counts.groupBy("addresses").agg(count("*").alias("customers"))


def answers_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Return active survey answers with a non-null customer ID."""
    return filter_active_answers(_read_survey_answers(spark, source))


def distinct_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return survey answers with exact duplicates removed."""
    return _read_survey_answers(spark, source).distinct()


def answers_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Count survey answers per tag ID, including inactive answers."""
    return (
        _read_survey_answers(spark, source)
        .groupBy("tag_id")
        .agg(count("*").alias("answers"))
    )


def answers_with_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join survey answers to accounts and tags, adding the email and tag text."""
    tagged_answers = with_tag_text(
        _read_survey_answers(spark, source),
        SourceTables(spark, source).read("recipe_tags"),
    )
    return tagged_answers.join(account_list(spark, source), "customer_id").select(
        "customer_id", "email", "tag_property", "is_active"
    )


def keen_respondents(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose active answer count exceeds the mean of the nonzero counts."""
    counts = count_active_answers(_read_survey_answers(spark, source))
    return counts.filter(
        col("food_pref_count") > counts.agg(avg("food_pref_count")).scalar()
    )


def account_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the account, address and survey answer counts."""
    account_count = account_list(spark, source).agg(count("*").alias("accounts"))
    tables = {
        "addresses": _read_addresses(spark, source),
        "answers": _read_survey_answers(spark, source),
    }
    return account_count.withColumns(
        {name: df.agg(count("*")).scalar() for name, df in tables.items()}
    )


def _read_addresses(spark: SparkSession, source: Source) -> DataFrame:
    return SourceTables(spark, source).read("customer_address")


def _read_survey_answers(spark: SparkSession, source: Source) -> DataFrame:
    return SourceTables(spark, source).read("customer_survey")
