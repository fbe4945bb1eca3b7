"""Entity resolution for company names using fuzzy matching and rename history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    levenshtein,
    lit,
    max_by,
    overlay,
    rpad,
    sequence,
    substring,
)

from lotfolio.functions.numbers import null_to_zero
from lotfolio.functions.text import normalize_name, strip_to_null
from lotfolio.operators.components import connected_components
from lotfolio.operators.relational import (
    latest_per_key,
    lookup_join,
    add_column_suffix,
    tiled_join,
)
from lotfolio.operators.tickers import get_latest_ticker_entries
from lotfolio.runtime import checkpoint

_SEGMENT_LENGTH = 10


def suggest_tickers(
    trades: DataFrame, tickers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest listed name and its ticker for each traded name missing from the ticker table.

    Names are compared by Levenshtein ``distance`` after normalising padding, case and accent encoding.
    Ties are broken by the most recent entry. The suggestion is null if no name is within ``max_distance``.

    When two matching names are split at the same fixed offsets, each pair of segments can be made equal by
    deleting ``max_distance`` characters from both. Any one segment is therefore a blocking key that finds every
    match. Each name uses its segment with the fewest candidates, so common words do not inflate the join.
    """
    entries = get_latest_ticker_entries(tickers).withColumn(
        "ticker", strip_to_null("ticker")
    )
    traded_assets = trades.select("asset").dropna().distinct()
    names = checkpoint(
        traded_assets.join(entries, "asset", "full").withColumn(
            "name", normalize_name("asset")
        )
    )
    unmatched = names.filter(col("seq").isNull()).select("asset", "name")
    query_segments = _split_into_segments(unmatched, F.length("name"))
    listed_segments = _split_into_segments(
        names.filter(col("ticker").isNotNull()), F.length("name") + max_distance
    )
    listed_segments = add_column_suffix(
        listed_segments, "listed", "start", "seq", "ticker"
    )

    segment_pairs = checkpoint(
        _match_similar_segments(query_segments, listed_segments, max_distance)
    )
    candidate_counts = segment_pairs.groupBy("start", "text").agg(
        F.sum("names").alias("found")
    )
    scored_segments = lookup_join(
        query_segments, candidate_counts, ["start", "text"]
    ).withColumn("rarity", -null_to_zero("found"))
    blocking_keys = checkpoint(
        latest_per_key(scored_segments, ["asset"], ["rarity", "start"]).join(
            segment_pairs, ["start", "text"]
        )
    )

    matches = (
        tiled_join(blocking_keys, listed_segments, ["start", "text_listed"])
        .withColumn("distance", levenshtein("name", "name_listed", max_distance))
        .filter(col("distance") >= 0)
        .withColumn("closeness", -col("distance"))
    )
    return unmatched.join(
        latest_per_key(matches, ["asset"], ["closeness", "seq"]), "asset", "left"
    ).select(
        "asset", col("asset_listed").alias("suggested_asset"), "ticker", "distance"
    )


def _split_into_segments(names: DataFrame, length: Column) -> DataFrame:
    """Explode each name into padded, fixed-width segments (``start``, ``text``) covering ``length`` characters."""
    offsets = sequence(lit(1), greatest(length, lit(1)), lit(_SEGMENT_LENGTH))
    segment_text = rpad(
        substring("name", col("start"), _SEGMENT_LENGTH), _SEGMENT_LENGTH, " "
    )
    return names.withColumn("start", explode(offsets)).withColumn("text", segment_text)


def _match_similar_segments(
    query_segments: DataFrame, listed_segments: DataFrame, num_deletions: int
) -> DataFrame:
    """Return the distinct pairs of query and listed segments that match by symmetric deletion.

    ``names`` is the number of listed names that contain the listed segment at that offset.
    """

    def generate_deletion_variants(segments: DataFrame, text_col: str) -> DataFrame:
        variants = segments.withColumns({"rest": col(text_col), "cut": lit(1)})
        for num_deleted in range(num_deletions):
            variants = variants.withColumn(
                "cut", explode(sequence("cut", lit(_SEGMENT_LENGTH - num_deleted)))
            )
            variants = variants.withColumn("rest", overlay("rest", lit(""), "cut", 1))
        return variants.drop("cut")

    query_texts = query_segments.select("start", "text").distinct()
    listed_texts = listed_segments.groupBy("start", "text_listed").agg(
        count("*").alias("names")
    )
    return (
        generate_deletion_variants(query_texts, "text")
        .join(
            generate_deletion_variants(listed_texts, "text_listed").hint("merge"),
            ["start", "rest"],
        )
        .drop("rest")
        .distinct()
    )


def current_names(trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """Map each ``asset`` in the ticker table, including former names, to its ``current_name``.

    A traded name with no entry is also mapped if it differs from a listed name only in padding, case or
    accent encoding. Misspellings are not fuzzy-matched.
    """
    entries = get_latest_ticker_entries(tickers)
    listed_names = entries.filter(strip_to_null("ticker").isNotNull()).withColumn(
        "name", normalize_name("asset")
    )
    name_lookup = latest_per_key(listed_names, ["name"], ["seq"]).selectExpr(
        "name", "asset AS entry"
    )
    unmatched = (
        trades.select("asset").dropna().distinct().join(entries, "asset", "left_anti")
    )
    aliases = (
        unmatched.withColumn("name", normalize_name("asset"))
        .join(name_lookup, "name")
        .drop("name")
    )
    groups = identity_groups(tickers).select("asset", "current_name")
    return groups.union(
        aliases.join(groups.toDF("entry", "current_name"), "entry").drop("entry")
    )


def identity_groups(tickers: DataFrame) -> DataFrame:
    """Assign each name to a group of names transitively linked by any current or past shared ticker.

    ``current_name`` is the group's most recently entered name. Each name's node ID is its maximum ``seq``.
    A ticker's names are linked only to the newest one, which avoids pairwise edges for widely shared tickers.
    """
    entries = tickers.filter(col("asset").isNotNull())
    name_nodes = entries.groupBy("asset").agg(F.max("seq").alias("node"))
    ticker_nodes = lookup_join(
        entries.select("asset", strip_to_null("ticker").alias("ticker")).dropna(),
        name_nodes,
        "asset",
    )
    latest_nodes = checkpoint(
        ticker_nodes.groupBy("ticker").agg(F.max("node").alias("node"))
    )
    edges = lookup_join(
        add_column_suffix(ticker_nodes, "a", "ticker"),
        add_column_suffix(latest_nodes, "b", "ticker"),
        "ticker",
    )

    ticker_counts = latest_nodes.groupBy("node").agg(count("*").alias("tickers"))
    members = checkpoint(
        name_nodes.join(ticker_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        max_by("asset", "node").alias("current_name"),
        count("*").alias("name_count"),
        null_to_zero(F.sum("tickers")).alias("ticker_count"),
    )
    return lookup_join(members, groups, "component").select(
        "asset", "current_name", "name_count", "ticker_count"
    )
