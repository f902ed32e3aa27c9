"""Digest sections, one operator per section, all keyed by (subject_id, report_date).

Inputs are classified payloads (see :mod:`daytally.operators.feeds`).  Each
section reads only the payload it needs and turns it into a line or a block
of Markdown with Spark's JSON, string and array functions.  Lists inside one
payload (issues, bookmarks, story ids, page links) are bounded by the feed
(20, 100, 30 items, one page) and are handled as arrays within the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.numbers import fixed, grouped, to_double
from daytally.functions.text import capitalize, first_nonempty, markdown_link, strip_ws, truncate_chars
from daytally.operators.feeds import jget, json_type, latest_any, pick_latest

KEYS = ["subject_id", "report_date"]

# Weekday names, Monday first.
WEEKDAYS_ZH = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]

# Weather condition labels and their Chinese names; other labels pass unchanged.
WEATHER_LABELS_ZH = {
    "Clear": "晴朗",
    "Sunny": "晴朗",
    "Partly cloudy": "多云",
    "Partly Cloudy": "多云",
    "Cloudy": "阴天",
    "Overcast": "阴沉",
    "Mist": "雾",
    "Fog": "雾",
    "Haze": "雾霾",
    "Light rain": "小雨",
    "Patchy rain possible": "小雨",
    "Moderate rain": "中雨",
    "Heavy rain": "大雨",
    "Light snow": "小雪",
    "Moderate snow": "中雪",
    "Heavy snow": "大雪",
    "Thundery outbreaks possible": "可能有雷暴",
}

# Owners of navigation links on a trending page (compared lower-cased).
DENIED_OWNERS = (
    "about", "apps", "blog", "collections", "contact", "enterprise", "explore", "features",
    "login", "orgs", "pricing", "settings", "signup", "sponsors", "topics", "trending",
)

REPO_URL_PREFIX = "https://github.com"
STORY_URL_PREFIX = "https://news.ycombinator.com/item?id="
REPO_LINK_RE = r'href="/([a-zA-Z0-9_.-]+)/([a-zA-Z0-9_.-]+)"'
NO_TITLE = "无标题"

# Fixed texts of the digest.
TASKS_HEADING = "## 📋 今日任务"
TASKS_UNCONFIGURED = "- 任务功能未配置（需 GITHUB_TOKEN 且在项目目录下运行）"
TASKS_REQUEST_FAILED = "- 请求失败"
TASKS_PARSE_FAILED = "- 解析失败"
TASKS_NONE = "- 没有待办任务，轻松的一天！"
STORIES_HEADING = "## 🔥 Hacker News"
STORIES_NONE = "暂无热门技术资讯"
NO_CODING = "昨天没写代码"


def _map_literal(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


# ---------------------------------------------------------------- header


def calendar_text() -> Column:
    """Title and year-progress line of a report date."""
    d = F.col("report_date")
    n = F.dayofyear(d)
    total = F.dayofyear(F.make_date(F.year(d), F.lit(12), F.lit(31)))
    pct = fixed((n / total) * 100, 1)
    title = F.concat(
        F.lit("# 📅 每日简报 - "),
        F.date_format(d, "yyyy年MM月dd日"),
        F.lit(" "),
        F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS_ZH]), F.weekday(d) + 1),
    )
    progress = F.concat(
        F.year(d).cast("string"), F.lit(" 年已过去 "), pct, F.lit("% ("), n.cast("string"), F.lit("/"),
        total.cast("string"), F.lit(")，今年还剩下 "), (total - n).cast("string"), F.lit(" 天，要珍惜时间哦！"),
    )
    return F.concat(title, F.lit("\n\n"), progress)


def calendar_header(keys: DataFrame) -> DataFrame:
    """Title and year-progress line for each (subject_id, report_date)."""
    return keys.select(*KEYS, calendar_text().alias("text"))


# ---------------------------------------------------------------- overview lines


def latest_usable_by_feed(classified: DataFrame) -> DataFrame:
    """Per (subject_id, report_date, feed): the usable payload with the greatest
    payload_id, for the single-payload feeds (every feed except stories)."""
    return pick_latest(
        classified.where(F.col("usable") & (F.col("feed") != "story")), ["subject_id", "report_date", "feed"]
    )


def _feed(latest: DataFrame, feed: str) -> DataFrame:
    return latest.where(F.col("feed") == feed)


def weather_text() -> Column:
    """``city：condition，min°C - max°C`` with the condition translated."""
    cond = strip_ws(F.coalesce(jget("doc", "$.current_condition[0].weatherDesc[0].value"), F.lit("")))
    label = F.coalesce(F.try_element_at(_map_literal(WEATHER_LABELS_ZH), cond), cond)
    lo = F.coalesce(jget("doc", "$.weather[0].mintempC"), F.lit("N/A"))
    hi = F.coalesce(jget("doc", "$.weather[0].maxtempC"), F.lit("N/A"))
    text = F.concat(F.col("request_key"), F.lit("："), label, F.lit("，"), lo, F.lit("°C - "), hi, F.lit("°C"))
    return F.when(json_type("doc") == "OBJECT", text)


def _lines(latest: DataFrame, feed: str, text: Column) -> DataFrame:
    """The section line of every key that has one."""
    return _feed(latest, feed).select(*KEYS, text.alias("text")).where(F.col("text").isNotNull())


def weather_line(latest: DataFrame) -> DataFrame:
    """The weather line; no row when the response isn't an object."""
    return _lines(latest, "weather", weather_text())


_NUMERIC_JSON = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]


def gold_text() -> Column:
    return F.concat(F.lit("黄金 "), fixed(to_double(jget("doc", "$.data.f43")) / 100, 2), F.lit(" 元/克"))


def bitcoin_text() -> Column:
    usd_v = F.try_variant_get(F.col("doc"), "$.bitcoin.usd", "variant")
    usd = F.when(json_type(usd_v).isin(_NUMERIC_JSON), F.try_variant_get(usd_v, "$", "double"))
    return F.concat(F.lit("比特币 $"), F.when(usd >= 1000, grouped(usd, 0)).otherwise(grouped(usd, 2)), F.lit(" USD"))


def price_text(gold: Column | str, bitcoin: Column | str) -> Column:
    """Both prices joined by ``。``; NULL when neither is present."""
    return F.nullif(F.concat_ws("。", gold, bitcoin), F.lit(""))


def price_line(latest: DataFrame) -> DataFrame:
    """Gold and bitcoin prices; no row when neither is present."""
    parts = latest.where(F.col("feed").isin("gold", "bitcoin")).groupBy(*KEYS).agg(
        F.max(F.when(F.col("feed") == "gold", gold_text())).alias("gold"),
        F.max(F.when(F.col("feed") == "bitcoin", bitcoin_text())).alias("bitcoin"),
    )
    return parts.select(*KEYS, price_text("gold", "bitcoin").alias("text")).where(F.col("text").isNotNull())


def poem_text() -> Column:
    """Poem content with optional ``—— author`` and ``《title》``; NULL when empty."""
    c = strip_ws(F.coalesce(jget("doc", "$.content"), F.lit("")))
    a = strip_ws(F.coalesce(jget("doc", "$.author"), F.lit("")))
    o = strip_ws(F.coalesce(jget("doc", "$.origin"), F.lit("")))
    text = (
        F.when((a != "") & (o != ""), F.concat(c, F.lit("—— "), a, F.lit("《"), o, F.lit("》")))
        .when(a != "", F.concat(c, F.lit("—— "), a))
        .when(o != "", F.concat(c, F.lit("《"), o, F.lit("》")))
        .otherwise(c)
    )
    return F.nullif(text, F.lit(""))


def poem_line(latest: DataFrame) -> DataFrame:
    """The day's poem; no row when empty."""
    return _lines(latest, "poem", poem_text())


def quote_text() -> Column:
    return F.nullif(strip_ws(jget("doc", "$.data.text")), F.lit(""))


def quote_line(latest: DataFrame) -> DataFrame:
    """The day's quote, stripped; no row when empty."""
    return _lines(latest, "quote", quote_text())


def _duration_words(t: Column) -> Column:
    for a, b in (("hrs", "小时"), ("hr", "小时"), ("mins", "分钟"), ("min", "分钟"), ("secs", "秒"), ("sec", "秒")):
        t = F.replace(t, F.lit(a), F.lit(b))
    return t


def _editor_parts(editors: Column) -> Column:
    """``name P%`` for the first three entries that have a name and a positive share."""
    kept = F.filter(
        F.slice(editors, 1, 3),
        lambda e: (F.coalesce(e["name"], F.lit("")) != "") & (F.coalesce(e["percent"], F.lit(0.0)) > 0),
    )
    return F.transform(kept, lambda e: F.concat(e["name"], F.lit(" "), e["percent"].try_cast("long").cast("string"), F.lit("%")))


def coding_text() -> Column:
    """Yesterday's coding time and top editor shares; NULL when the response isn't an object."""
    secs = F.coalesce(jget("doc", "$.cumulative_total.seconds", "double"), F.lit(0.0))
    t = _duration_words(F.coalesce(jget("doc", "$.cumulative_total.text"), F.lit("")))
    editors = F.transform(
        F.coalesce(F.try_variant_get(F.col("doc"), "$.data[0].editors", "array<variant>"), F.array()),
        lambda e: F.struct(
            F.try_variant_get(e, "$.name", "string").alias("name"),
            F.try_variant_get(e, "$.percent", "double").alias("percent"),
        ),
    )
    parts = _editor_parts(editors)
    line = F.concat(F.lit("花了 "), strip_ws(t))
    line = F.when(F.size(parts) > 0, F.concat(line, F.lit("。"), F.array_join(parts, "，"))).otherwise(line)
    return F.when(json_type("doc") == "OBJECT", F.when(secs <= 0, F.lit(NO_CODING)).otherwise(line))


def coding_line(latest: DataFrame) -> DataFrame:
    """Yesterday's coding line from the coding feed."""
    return _lines(latest, "coding", coding_text())


def running_text(y: Column, m: Column, yr: Column) -> Column:
    """``昨天跑了 X 公里；本月…；今年…`` with ``没跑`` for totals that are not positive."""
    def part(v, label):
        return F.when(v > 0, F.concat(F.lit(f"{label}跑了 "), fixed(v, 2), F.lit(" 公里"))).otherwise(F.lit(f"{label}没跑"))

    return F.concat_ws("；", part(y, "昨天"), part(m, "本月"), part(yr, "今年"))


def running_summary() -> Column:
    """Yesterday, month and year distances from the running feed; NULL without any period."""
    p = F.try_variant_get(F.col("doc"), "$.stats.period_stats", "variant")
    nonempty = (json_type(p) == "OBJECT") & (F.size(F.try_variant_get(p, "$", "map<string,variant>")) > 0)

    def km(period):
        return F.coalesce(to_double(F.try_variant_get(p, f"$.{period}.total_distance", "string")), F.lit(0.0))

    text = running_text(km("yesterday"), km("month"), km("year"))
    return F.when((json_type("doc") == "OBJECT") & nonempty, text)


def running_line(latest: DataFrame) -> DataFrame:
    """The running line from the running feed."""
    return _lines(latest, "running", running_summary())


# ---------------------------------------------------------------- tasks


def _entries(items: Column, k: int, keep, fields) -> Column:
    """Structs (pos from 1, then ``fields``) of the first ``k`` array elements that are objects and pass ``keep``."""
    placed = F.transform(F.slice(items, 1, k), lambda e, i: F.struct((i + 1).alias("pos"), e.alias("e")))
    kept = F.filter(placed, lambda x: (json_type(x["e"]) == "OBJECT") & keep(x["e"]))
    return F.transform(kept, lambda x: F.struct(x["pos"].alias("pos"), *fields(x["e"])))


def issue_entries() -> Column:
    """Open tasks of an issues response: the first 20 array elements, minus
    non-objects, pull requests and the dependency dashboard."""

    def title(e: Column) -> Column:
        return F.try_variant_get(e, "$.title", "string")

    def keep(e: Column) -> Column:
        pr = F.try_variant_get(e, "$.pull_request", "variant")
        return (pr.isNull() | F.is_variant_null(pr)) & (strip_ws(F.coalesce(title(e), F.lit(""))) != "Dependency Dashboard")

    def fields(e: Column) -> list[Column]:
        shown = strip_ws(F.coalesce(F.nullif(title(e), F.lit("")), F.lit(NO_TITLE)))
        return [shown.alias("title"), F.coalesce(F.try_variant_get(e, "$.html_url", "string"), F.lit("")).alias("url")]

    return _entries(F.try_variant_get(F.col("doc"), "$", "array<variant>"), 20, keep, fields)


def task_items(classified: DataFrame) -> DataFrame:
    """Open tasks from the newest usable issues payload whose body is a JSON array."""
    picked = pick_latest(
        classified.where((F.col("feed") == "issues") & F.col("usable") & (json_type("doc") == "ARRAY")), KEYS
    )
    return picked.select(*KEYS, F.inline(issue_entries()))


def link_lines(entries: Column) -> Column:
    """Entries with title and url as one text, a link a line; NULL when there are none."""
    return F.nullif(F.array_join(F.transform(entries, lambda x: markdown_link(x["title"], x["url"])), "\n"), F.lit(""))


def _ordered_lines(df: DataFrame, order: str, line: Column, name: str = "lines") -> DataFrame:
    """Join a bounded list of lines per key in ``order`` (lists are capped by
    their feed: at most 100 lines)."""
    return df.groupBy(*KEYS).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), line.alias("l")))), lambda s: s["l"]),
            "\n",
        ).alias(name)
    )


def task_text() -> Column:
    """What an issues payload, usable or not, makes of the task block: its tasks,
    or a fallback bullet (request error, HTTP status, parse error, none)."""
    return (
        F.when(F.col("error").isNotNull(), F.concat(F.lit("- "), F.col("error")))
        .when(F.col("status").isNull(), F.lit(TASKS_REQUEST_FAILED))
        .when(F.col("status") != 200, F.concat(F.lit("- HTTP "), F.col("status").cast("string")))
        .when(F.col("doc").isNull(), F.lit(TASKS_PARSE_FAILED))
        .when(json_type("doc") == "ARRAY", F.coalesce(link_lines(issue_entries()), F.lit(TASKS_NONE)))
        .otherwise(F.lit(TASKS_NONE))
    )


def task_block(text: Column | str) -> Column:
    """The task section, with its fallback when no issues payload landed."""
    return F.concat(F.lit(TASKS_HEADING + "\n\n"), F.coalesce(text, F.lit(TASKS_UNCONFIGURED)))


def task_section(keys: DataFrame, classified: DataFrame) -> DataFrame:
    """The task block for every key, from its newest issues payload."""
    picked = latest_any(classified, "issues").select(*KEYS, task_text().alias("tasks"))
    return keys.join(picked, KEYS, "left").select(*KEYS, task_block("tasks").alias("text"))


# ---------------------------------------------------------------- trending


def _repo_names(body: Column) -> Column:
    """Repository names ``owner/repo`` linked from a page, in page order, without
    navigation owners and repeats (first occurrence kept)."""
    owners = F.regexp_extract_all(body, F.lit(REPO_LINK_RE), 1)
    repos = F.regexp_extract_all(body, F.lit(REPO_LINK_RE), 2)
    pairs = F.arrays_zip(owners.alias("o"), repos.alias("r"))
    denied = F.array(*[F.lit(x) for x in DENIED_OWNERS])
    kept = F.filter(pairs, lambda p: ~F.array_contains(denied, F.lower(p["o"])))
    return F.array_distinct(F.transform(kept, lambda p: F.concat(p["o"], F.lit("/"), p["r"])))


def trending_label(key: Column) -> Column:
    """Language label: first letter upper case, rest lower; ``All`` when empty."""
    return F.when(F.coalesce(key, F.lit("")) == "", F.lit("All")).otherwise(capitalize(key))


def trending_links(latest: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` repository links of each day's trending page."""
    t = _feed(latest, "trending").select(
        *KEYS, F.posexplode(F.slice(_repo_names(F.col("body")), 1, k)).alias("p", "name"), "request_key"
    )
    return t.select(
        *KEYS,
        (F.col("p") + 1).cast("int").alias("rank"),
        "name",
        F.concat(F.lit(REPO_URL_PREFIX + "/"), F.col("name")).alias("url"),
        trending_label(F.col("request_key")).alias("label"),
    )


def trending_history(latest: DataFrame) -> DataFrame:
    """How long and how high each repository trended, per language label.

    n_days counts the report dates on which any subject's page has it,
    longest_streak the most consecutive ones; best_place is its smallest
    place among a page's repositories.  Pages are reduced to one row per
    repository and date before the shuffle; the window that numbers a
    repository's dates holds one row per calendar day.
    """
    listed = _feed(latest, "trending").select(
        trending_label(F.col("request_key")).alias("label"),
        "report_date",
        F.posexplode(_repo_names(F.col("body"))).alias("place", "name"),
    )
    days = listed.groupBy("label", "name", "report_date").agg((F.min("place") + 1).alias("place"))
    # consecutive dates minus their number give the same date
    nth = F.row_number().over(Window.partitionBy("label", "name").orderBy("report_date"))
    streaks = (
        days.withColumn("streak", F.date_sub("report_date", nth))
        .groupBy("label", "name", "streak")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
            F.min("place").alias("place"),
        )
    )
    return streaks.groupBy("label", "name").agg(
        F.sum("n").cast("int").alias("n_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("place").cast("int").alias("best_place"),
        F.max("n").cast("int").alias("longest_streak"),
    )


def trending_text(k: int = 5) -> Column:
    """``## 📊 GitHub <Label> Trending`` block; NULL without links."""
    names = F.slice(_repo_names(F.col("body")), 1, k)
    lines = F.array_join(
        F.transform(names, lambda n: markdown_link(n, F.concat(F.lit(REPO_URL_PREFIX + "/"), n))), "\n"
    )
    text = F.concat(F.lit("## 📊 GitHub "), trending_label(F.col("request_key")), F.lit(" Trending\n\n"), lines)
    return F.when(F.size(names) > 0, text)


def trending_section(latest: DataFrame) -> DataFrame:
    """The trending repositories block; no row without links."""
    return _lines(latest, "trending", trending_text())


# ---------------------------------------------------------------- bookmarks


def bookmark_title(url: Column, title: Column, website_title: Column, max_len: int = 50) -> Column:
    """Display title of a bookmark.

    For a host containing ``github.com`` the path (no query, fragment or
    ``;params`` of its last segment) without outer slashes; otherwise, or when
    that is empty, the first non-empty of title and website title, stripped,
    else ``无标题``.  Longer than ``max_len`` code points: cut with ``…``.
    """
    host = F.when(url.contains("://"), F.regexp_extract(url, r"://([^/?#]*)", 1)).otherwise(F.lit(""))
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    path = F.regexp_replace(path, r";[^/]*$", "")
    gh = F.btrim(path, F.lit("/"))
    fallback = F.coalesce(F.nullif(strip_ws(F.coalesce(first_nonempty(title, website_title), F.lit(""))), F.lit("")), F.lit(NO_TITLE))
    chosen = F.when(F.lower(host).contains("github.com") & (gh != ""), gh).otherwise(fallback)
    return truncate_chars(chosen, max_len)


def bookmark_entries(k: int = 100) -> Column:
    """Yesterday's bookmarks of a response: the list is the body or its
    ``results``; the first ``k`` entries, minus non-objects and blank URLs."""
    doc = F.col("doc")
    found = (
        F.when(json_type(doc) == "ARRAY", F.try_variant_get(doc, "$", "array<variant>"))
        .when(json_type(doc) == "OBJECT", F.try_variant_get(doc, "$.results", "array<variant>"))
    )

    def url(e: Column) -> Column:
        return strip_ws(F.coalesce(F.try_variant_get(e, "$.url", "string"), F.lit("")))

    def fields(e: Column) -> list[Column]:
        titles = (F.try_variant_get(e, f"$.{name}", "string") for name in ("title", "website_title"))
        return [bookmark_title(url(e), *titles).alias("title"), url(e).alias("url")]

    return _entries(F.coalesce(found, F.array()), k, lambda e: url(e) != "", fields)


def bookmark_items(latest: DataFrame) -> DataFrame:
    """Yesterday's bookmarks from the bookmarks feed, with display titles."""
    return _feed(latest, "bookmarks").select(*KEYS, F.inline(bookmark_entries()))


# ---------------------------------------------------------------- stories


def ranked_ids(scan: int = 30) -> Column:
    """The first ``scan`` ids of a ranking response, as text."""
    ids = F.slice(F.try_variant_get(F.col("doc"), "$", "array<variant>"), 1, scan)
    return F.transform(ids, lambda e: F.try_variant_get(e, "$", "string"))


def story_entry(min_score: int = 50) -> Column:
    """title, url and score of a story response; NULL when it isn't an object or scores less than ``min_score``."""
    score = F.coalesce(F.try_variant_get(F.col("doc"), "$.score", "double"), F.lit(0.0))
    url = F.try_variant_get(F.col("doc"), "$.url", "string")
    own = F.when(url.isNull() | url.isin("", "null"), F.concat(F.lit(STORY_URL_PREFIX), F.col("request_key"))).otherwise(url)
    title = F.coalesce(F.nullif(F.try_variant_get(F.col("doc"), "$.title", "string"), F.lit("")), F.lit(NO_TITLE))
    entry = F.struct(title.alias("title"), own.alias("url"), score.try_cast("long").alias("score"))
    return F.when((json_type("doc") == "OBJECT") & (score >= min_score), entry)


def top_stories(classified: DataFrame, latest: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` qualifying stories among the first ranked ids, in rank order."""
    ids = _feed(latest, "story_ids").select(*KEYS, F.posexplode(ranked_ids()).alias("p", "request_key"))
    stories = pick_latest(
        classified.where((F.col("feed") == "story") & F.col("usable")), ["subject_id", "report_date", "request_key"]
    ).select(*KEYS, "request_key", story_entry().alias("story"))
    joined = ids.join(stories.where(F.col("story").isNotNull()), KEYS + ["request_key"])
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy("p"))
    return (
        joined.withColumn("n", place)
        .where(F.col("n") <= k)
        .select(*KEYS, (F.col("p") + 1).cast("int").alias("rank"), F.col("request_key").try_cast("long").alias("story_id"), "story.*")
    )


def story_block(lines: Column | str) -> Column:
    """``## 🔥 Hacker News`` block with its fallback line."""
    return F.concat(F.lit(STORIES_HEADING + "\n\n"), F.coalesce(lines, F.lit(STORIES_NONE)))


def story_section(keys: DataFrame, stories: DataFrame) -> DataFrame:
    """The news block for every key, with its fallback line."""
    lines = _ordered_lines(stories, "rank", markdown_link("title", "url"))
    return keys.join(lines, KEYS, "left").select(*KEYS, story_block("lines").alias("text"))
