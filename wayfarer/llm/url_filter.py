"""Allow or block URLs by rules, and all others by their characters.

Rules name a host with its subdomains and the start of a path. For URLs that no
rule decides, two character models, learned from the URLs that rules allow and
block, say how likely the URL is in either group. Each predicts a character from
those before it: what was seen after the longest context counts most, and is
smoothed with the prediction from the next shorter context (Witten and Bell,
1991). A context that was never seen leaves the prediction to the shorter ones,
so contexts grow with the data, up to ORDER - 1 characters. The score is the mean
log-likelihood difference per character.

The models shall not merely learn the rules again. Words that rules name, such as
"com" or "en", are therefore left out of what they read. Nor do they learn from
top-level domains where rules only allow or only block, unless there are no
others: a site's name would give the verdict away there, also for those of its
pages that no rule means.

One host in HELD_OUT is not learned from. A URL is blocked above a limit that
only ``false_blocks`` of the allowed URLs of these hosts exceed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, functions as F

from wayfarer.llm.storage import stored

ORDER = 8
HELD_OUT = 5
#: Pieces of ORDER characters that make up more than one in COMMON of all are
#: broadcast, fewer than COMMON rows. All others are joined by a shuffle.
COMMON = 10_000
#: What URLs are spelled in, next to ^ before the URL: lower-case letters, 0 for
#: every digit, these signs, and ~ for everything else.
SIGNS = "-._/?=&#%:+"
ALPHABET_SIZE = 26 + 1 + len(SIGNS) + 2

#: Rules as (host, start of path, verdict).
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, from the first "://" to "/", "?", "#" or the end,
    and the path, from there to "?", "#" or the end. Both are empty for null and
    without "://"."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def telling_part(url: Column, rules: list[Rule]) -> Column:
    """A URL from "://" on, without the words that rules name, spelled in the
    models' alphabet."""
    rest = F.regexp_replace(F.lower(url), "^.*?://", "")
    words = {word for host, path, _ in rules for word in re.findall("[a-z0-9-]+", f"{host}{path}".lower())}
    if words:
        rest = F.regexp_replace(rest, f"(?<![a-z0-9-])(?:{'|'.join(sorted(words))})(?![a-z0-9-])", "")
    return F.regexp_replace(F.regexp_replace(rest, "[0-9]", "0"), f"[^a-z0{SIGNS[1:]}\\-]", "~")


def is_instructive(host: Column, rules: list[Rule]) -> Column:
    """Whether rules both allow and block under a host's top-level domain; true
    for all hosts if that is so nowhere."""
    verdicts: dict[str, set[str]] = {}
    for name, _, verdict in rules:
        verdicts.setdefault(name.rpartition(".")[2], set()).add(verdict)
    mixed = [domain for domain, found in verdicts.items() if len(found) > 1]
    return F.substring_index(host, ".", -1).isin(mixed) if mixed else F.lit(True)


def url_grams(text: Column) -> Column:
    """Every character of a text together with the ORDER - 1 before it."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.substring(
        F.concat(F.lit("^" * (ORDER - 1)), text), at, F.lit(ORDER))))


def character_model(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference, blocked minus allowed, of every gram's last
    character given those before it: rows (gram, difference).

    ``grams`` has a row per gram with its counts ``allow`` and ``block``, 0 for
    grams that only undecided URLs have.
    """
    classes = ("allow", "block")
    model = None
    for size in range(1, ORDER + 1):
        context = Window.partitionBy(F.expr(f"left(gram, {size - 1})"))
        counts = grams.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
        if model is None:
            counts = counts.select("*", *[F.lit(1 / ALPHABET_SIZE).alias(f"short_{c}") for c in classes])
        else:
            counts = counts.join(model, F.expr(f"right(gram, {size - 1})") == F.col("shorter")).drop("shorter")
        smoothed = []
        for c in classes:
            kinds = F.greatest(F.count(F.when(F.col(c) > 0, 1)).over(context), F.lit(1))
            smoothed.append(((F.col(c) + kinds * F.col(f"short_{c}")) / (F.sum(c).over(context) + kinds)).alias(f"short_{c}"))
        model = counts.select(F.col("gram").alias("shorter"), *smoothed)
    return model.select(F.col("shorter").alias("gram"), (F.ln("short_block") - F.ln("short_allow")).alias("difference"))


def _scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """The mean difference over the characters of every URL: (row, score)."""
    model = stored(character_model(counts).join(counts.select("gram", "seen"), "gram"), "url_model")
    total = model.agg(F.sum("seen")).first()[0] or 0
    common = F.broadcast(model.where(F.col("seen") * COMMON > total).select("gram", "difference"))
    found = urls.select("row", F.explode("grams").alias("gram")).join(common, "gram", "left")
    rare = found.where("difference is null").select("row", "gram").join(model.where(F.col("seen") * COMMON <= total), "gram")
    return found.where("difference is not null").select("row", "difference").unionByName(
        rare.select("row", "difference")).groupBy("row").agg(F.avg("difference").alias("score"))


def judged_urls(pages: DataFrame, rules: list[Rule], false_blocks: float = 0.01) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block), score and
    learned, whether the models learned from the URL.

    A null or empty URL, and one of nothing but words that rules name, has no
    score and is allowed. If there is nothing allowed or nothing blocked to learn
    from, undecided URLs are allowed.
    """
    host, path = host_and_path(F.col("url"))
    decided = stored(pages.select("page_id", host.alias("host"), path.alias("path"), telling_part(F.col("url"), rules).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "*", deciding_rule(F.col("host"), F.col("path"), rules).alias("found"),
        (F.pmod(F.xxhash64("host"), F.lit(HELD_OUT)) == 0).alias("held_out")), "decided_urls")
    instructive = is_instructive(F.col("host"), rules) & F.col("found").isNotNull()
    left = [instructive & ~F.col("held_out") & (F.col("found.verdict") == c) for c in ("allow", "block")]
    if not all(decided.agg(*[F.count_if(rows) for rows in left]).first()):  # too few hosts to hold some out
        left = [F.col("found.verdict") == c for c in ("allow", "block")]
    learned = F.coalesce(left[0] | left[1], F.lit(False))

    urls = decided.select("row", learned.alias("learned"), "found.verdict", url_grams(F.col("text")).alias("grams"))
    counts = stored(urls.select(F.explode("grams").alias("gram"), "verdict", "learned").groupBy("gram").agg(
        F.count("*").alias("seen"),
        *[F.count_if(F.col("learned") & (F.col("verdict") == c)).alias(c) for c in ("allow", "block")]), "url_grams")

    scored = stored(decided.withColumn("learned", learned).drop("text").join(_scores(urls, counts), "row", "left"), "url_scores")
    allowed = F.when(F.col("found.verdict") == "allow", F.col("score"))
    known = scored.agg(F.percentile_approx(F.when(F.col("held_out"), allowed), 1 - false_blocks, 10000).alias("held_out"),
                       F.percentile_approx(allowed, 1 - false_blocks, 10000).alias("all"),
                       F.max(F.col("found.verdict") == "block").alias("blocks")).first()
    limit = known["all"] if known["held_out"] is None else known["held_out"]
    limit = max(limit, 0.0) if limit is not None and known["blocks"] else float("inf")
    by_model = F.when(F.col("score") > limit, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_model).alias("verdict"),
                         "score", "learned")
