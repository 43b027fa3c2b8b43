"""Audit how well the bank name normalization rules cover user-entered spellings."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from creditloom.functions.banks import normalize_bank_name, match_bank_name
from creditloom.operators.components import connected_components
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.operators.spelling import with_typo_patterns
from creditloom.sources.scratch import materialize
from creditloom.sources.warehouse import read_table, read_tables

# Without a routing number, a name is treated as a typo only if its match is several times as
# frequent and its own count is plausible for one specific typo.
_MIN_FREQUENCY_RATIO = 3
_TYPO_RATE = 0.005
_TYPOS_BY_CHANCE = 2

# Acronyms that differ by one letter are often different banks, so they need a much higher ratio.
_MAX_INITIALS = 3
_MIN_RATIO_FOR_INITIALS = 100

_ACCENTED_LETTERS = "".join(map(chr, range(0xC0, 0x180)))
_PLAIN_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)


def _select_bank_accounts(details: DataFrame) -> DataFrame:
    return details.filter(col("kind") == "bank").select("bank_name", "routing_num")


def bank_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the rules normalize each spelling, to find incorrect merges and missed matches."""
    accounts = _select_bank_accounts(read_table(spark, data_dir, "borrower_details"))
    upper_name = upper("bank_name")
    spellings = materialize(
        accounts.filter(col("bank_name").isNotNull())
        .groupBy("bank_name")
        .count()
        .select(
            col("bank_name").alias("spelling"),
            normalize_bank_name(upper_name).alias("canonical_name"),
            match_bank_name(upper_name).isNotNull().alias("rule_matched"),
            col("count").alias("n_accounts"),
        )
    )
    totals = spellings.groupBy("canonical_name").agg(F.sum("n_accounts").alias("total"))
    share = (col("n_accounts") / col("total")).alias("share_of_canonical")
    return lookup_join(spellings, totals, ["canonical_name"]).select(
        *spellings.columns, share
    )


def _normalize_name(name_col: str) -> Column:
    """Convert to upper case, then collapse and trim whitespace."""
    return trim(regexp_replace(upper(name_col), r"\s+", " "))


def _strip_accents_and_punctuation(normalized_name: Column) -> Column:
    """Remove accents and punctuation from a normalized name."""
    unaccented = translate(normalized_name, _ACCENTED_LETTERS, _PLAIN_LETTERS)
    return regexp_replace(unaccented, r"[^\p{L}\p{N} ]", "")


def _find_misspelling_edges(usage_counts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each misspelled name's id to the id of its best match."""
    routing_count = when(col("routing_num").isNotNull(), struct("n", "routing_num"))
    names = (
        usage_counts.filter(col("letters") != "")
        .groupBy("name_id", "letters", "routing_num")
        .agg(F.sum("n").alias("n"))
        .groupBy("name_id", "letters")
        .agg(
            F.sum("n").alias("n"),
            F.max(routing_count)["routing_num"].alias("routing_num"),
        )
    )
    ratio = when(length("letters") <= _MAX_INITIALS, _MIN_RATIO_FOR_INITIALS)
    names = names.withColumn("min_ratio", ratio.otherwise(_MIN_FREQUENCY_RATIO))
    patterns = with_typo_patterns(names, "letters")
    # Block on each name's most frequent routing number. Names without one match against all names.
    global_scope = lit("any bank")
    routing_scope = coalesce("routing_num", global_scope)
    most_frequent = F.max(struct("n", "name_id")).alias("best")
    best_candidates = (
        patterns.withColumn("scope", explode(array(routing_scope, global_scope)))
        .groupBy("pattern", "scope")
        .agg(most_frequent)
    )
    n, best_n = col("n"), col("best.n")
    is_likely_typo = (n * col("min_ratio") <= best_n) & (
        n <= _TYPOS_BY_CHANCE + _TYPO_RATE * best_n
    )
    return (
        patterns.withColumn("scope", routing_scope)
        .join(best_candidates, ["pattern", "scope"])
        .groupBy("name_id", "n", "routing_num", "min_ratio")
        .agg(F.max("best").alias("best"))
        .filter(col("routing_num").isNotNull() | is_likely_typo)
        .select(col("name_id").alias("a"), col("best.name_id").alias("b"))
    )


def group_bank_spellings(entries: DataFrame) -> DataFrame:
    """Cluster the spellings in ``(bank_name, routing_num)`` rows; see ``bank_spelling_groups``."""
    usage_counts = materialize(
        entries.filter(col("bank_name").isNotNull())
        .groupBy(col("bank_name").alias("spelling"), "routing_num")
        .agg(count("*").alias("n"))
        .withColumn(
            "letters",
            replace(
                _strip_accents_and_punctuation(_normalize_name("spelling")), lit(" ")
            ),
        )
        .withColumn("name_id", xxhash64("letters"))
    )
    components = connected_components(_find_misspelling_edges(usage_counts)).toDF(
        "name_id", "component"
    )
    spellings = usage_counts.groupBy("spelling", "name_id").agg(
        F.sum("n").alias("n_rows")
    )
    spellings = materialize(
        lookup_join(spellings, components, ["name_id"], measure=usage_counts).select(
            "spelling", "n_rows", coalesce("component", "name_id").alias("group")
        )
    )
    top_spelling = F.min(
        struct(-col("n_rows"), _normalize_name("spelling").alias("name"))
    )["name"]
    groups = spellings.groupBy("group").agg(
        top_spelling.alias("group_name"),
        count("*").alias("group_spellings"),
        F.sum("n_rows").alias("group_rows"),
    )
    group_name = col("group_name")
    proposed_name = coalesce(
        match_bank_name(group_name),
        match_bank_name(_strip_accents_and_punctuation(group_name)),
        group_name,
    )
    current_name = normalize_bank_name(upper("spelling"))
    joined = lookup_join(
        spellings, groups.withColumn("proposed_name", proposed_name), ["group"]
    )
    return joined.select(
        "spelling",
        "n_rows",
        "group_name",
        "group_spellings",
        "group_rows",
        current_name.alias("current_name"),
        "proposed_name",
        (current_name != col("proposed_name")).alias("missed_by_rules"),
    )


def bank_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled bank names that the fixed rules miss, and propose one name per group.

    Spellings that differ only in case, accents, spaces or punctuation are treated as one name. A
    name is merged with the most frequent name within one edit if both have the same most frequent
    routing number or, when it has none, if it is rare enough to be a typo. This keeps similarly
    named banks separate. The proposed name is the group's most frequent spelling, normalized by
    the rules. Returns one row per spelling in the bank accounts and the applications.
    """
    tables = read_tables(spark, data_dir, "borrower_details", "model_inputs")
    applications = tables["model_inputs"].select("bank_name")
    return group_bank_spellings(
        union_by_name(_select_bank_accounts(tables["borrower_details"]), applications)
    )
