"""Assembly of one Markdown digest per (subject_id, report_date).

Each payload is turned into its part of the digest where it is read.  One
aggregation then gathers the newest part of every feed in a row per subject and
day, so payloads are read once and shuffled once, without their bodies.

Layout, top to bottom: title and year progress; the overview (weather, prices,
coding, running; omitted when all four are missing); tasks; bookmarks (omitted
when none); trending repositories (omitted when none); news; the poem (omitted
when none); a rule and the closing greeting with the quote.  Blocks are
separated by one blank line and the document has no final newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.text import markdown_link
from daytally.operators import sections as S
from daytally.operators.feeds import classify_payloads

KEYS = S.KEYS

OVERVIEW_BULLETS = (
    ("weather", "- 今日天气。"),
    ("price", "- 今日指数。"),
    ("coding", "- 昨日编程。"),
    ("running", "- 昨日跑步。"),
)


def payload_parts(classified: DataFrame) -> DataFrame:
    """What each payload adds to its digest: text for most feeds, a ranking or a story for news.

    Tasks have a text even if the payload is unusable, as the digest says why.
    """
    texts = {
        "weather": S.weather_text(),
        "gold": S.gold_text(),
        "bitcoin": S.bitcoin_text(),
        "coding": S.coding_text(),
        "running": S.running_summary(),
        "issues": S.task_text(),
        "bookmarks": S.link_lines(S.bookmark_entries()),
        "trending": S.trending_text(),
        "poem": S.poem_text(),
        "quote": S.quote_text(),
    }
    feed = F.col("feed")
    text = F.lit(None).cast("string")
    for name, own in texts.items():
        text = F.when(feed == name, own).otherwise(text)
    return classified.select(
        *KEYS,
        "feed",
        "request_key",
        F.when(F.col("usable") | (feed == "issues"), F.col("payload_id")).alias("place"),
        text.alias("text"),
        F.when(feed == "story_ids", S.ranked_ids()).alias("ranking"),
        F.when(feed == "story", S.story_entry()).alias("story"),
    )


def newest_parts(parts: DataFrame) -> DataFrame:
    """One row per subject and day with the newest part of each feed; stories keep
    the newest response per id (a feed has as many as it ranks)."""

    def newest(feed: str, value: str = "text") -> Column:
        return F.max_by(value, F.when(F.col("feed") == feed, F.col("place"))).alias(feed)

    feeds = ("weather", "gold", "bitcoin", "coding", "running", "issues", "bookmarks", "trending", "poem", "quote")
    is_story = (F.col("feed") == "story") & F.col("place").isNotNull()
    stories = F.collect_set(F.when(is_story, F.struct("request_key", "place", "story"))).alias("stories")
    return parts.groupBy(*KEYS).agg(*map(newest, feeds), newest("story_ids", "ranking"), stories)


def top_story_lines(ranking: Column | str, stories: Column | str, k: int = 5) -> Column:
    """Links to the first ``k`` qualifying stories in rank order; NULL when there are none."""

    def newest(key: Column) -> Column:
        return F.array_max(F.filter(stories, lambda s: s["request_key"] == key))["story"]

    found = F.filter(F.transform(ranking, newest), lambda s: s.isNotNull())
    return F.nullif(F.array_join(F.transform(F.slice(found, 1, k), lambda s: markdown_link(s["title"], s["url"])), "\n"), F.lit(""))


def fold_digests(newest: DataFrame) -> DataFrame:
    """One document per row of :func:`newest_parts`."""
    named = newest.withColumn("price", S.price_text("gold", "bitcoin"))
    bullets = F.concat_ws("\n", *[F.concat(F.lit(prefix), F.col(n)) for n, prefix in OVERVIEW_BULLETS])
    body = F.concat_ws(
        "\n\n",
        S.calendar_text(),
        F.when(bullets != "", F.concat(F.lit("## 📈 今日概览\n\n"), bullets)),
        S.task_block("issues"),
        F.concat(F.lit("## 🔖 昨日收藏\n\n"), F.col("bookmarks")),
        "trending",
        S.story_block(top_story_lines("story_ids", "stories")),
        F.concat(F.lit("## 📜 今日诗词\n\n"), F.col("poem")),
        F.concat(F.lit("---\n✨ Have a great day! "), F.coalesce("quote", F.lit(""))),
    )
    return named.select(*KEYS, body.alias("text"))


def build_digests(payloads: DataFrame) -> DataFrame:
    """Every digest for the subjects and report dates present in ``payloads``.

    Columns: subject_id, report_date, text, n_chars.
    """
    return fold_digests(newest_parts(payload_parts(classify_payloads(payloads)))).withColumn("n_chars", F.length("text"))
