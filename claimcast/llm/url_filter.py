"""URL filtering: apply explicit allow/block rules, then fall back to a naive Bayes classifier.

Hosts and paths are segmented into words, including concatenated ones such as ``bestcasinobonus``.
The classifier learns which words co-occur with blocklisted words, so it also catches URLs that
contain no blocklisted word.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    create_map,
    exp,
    explode,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    try_url_decode,
    when,
    zeroifnull,
)

from claimcast.llm.columns import clean_text, temp_column_name
from claimcast.llm.segmentation import extract_letter_runs, segment_names
from claimcast.operators.skew import broadcast_if_small
from claimcast.sources.folders import materialize

# Keywords that indicate gambling, adult, drug-selling, advertising and malicious sites.
BLOCKED_WORDS = tuple("""
    bets betting casino gambling jackpot poker roulette slots
    adult escort porn xxx
    pills viagra
    ads adserver clickbait spam
    keygen malware phishing warez
    """.split())
_MARKUP_PATTERN = (
    r"<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,32};"
)
# Markup starts with < or &. Capturing the text up to the next such character as group 2 avoids
# trying every markup alternative at each character of plain text.
_TEXT_AFTER_MARKUP_PATTERN = rf"(?is)(?:{_MARKUP_PATTERN})([^<&]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, with ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule says allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_visible_text(html_col: str = "html") -> Column:
    """Strip tags, scripts, styles, comments and entities from HTML for word counting."""
    return regexp_replace(clean_text(html_col), _TEXT_AFTER_MARKUP_PATTERN, " $2")


def parse_host_and_path(url_col: str = "url") -> Column:
    """Parse a URL into a struct of ASCII-lowercased ``host`` and ``path``, empty without ://."""
    host, path = (
        regexp_extract(clean_text(url_col), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return struct(host.alias("host"), path.alias("path"))


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    smoothing: float = 1.0,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_score`` by ``url``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    URL is blocked when its ``block_score`` exceeds 0.5. The score is a multinomial naive Bayes
    probability. The model is trained on all distinct addresses, labelled as blocked if the host
    contains one of ``blocked_words``. Words are deduplicated per host and per path so that a very
    long URL cannot skew the model. ``word_counts`` is the unigram model for word segmentation.

    A null URL, or one without ``://``, has an empty host and path. An address without words scores
    0. All input rows are returned, but duplicates count once in training. Empty input produces
    empty output.
    """
    addresses = pages.select(parse_host_and_path().alias("address")).distinct()
    tokens = _tokenize_urls(addresses, word_counts, blocked_words)
    lookup_col = temp_column_name()
    scores = _compute_block_scores(tokens, blocked_words, smoothing).select(
        struct("*").alias(lookup_col)
    )
    joined = pages.join(
        broadcast_if_small(materialize(scores)),
        parse_host_and_path() == col(lookup_col)["address"],
        "left",
    )
    host, path = col("host"), col("path")
    score = coalesce(col(lookup_col)["block_score"], lit(0.0))
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = (when(rule.fits(host, path), rule.name) for rule in sorted_rules)
    verdicts = (when(rule.fits(host, path), rule.verdict) for rule in sorted_rules)
    output_columns = {
        "rule": coalesce(*rule_names, lit(None).cast("string")),
        "verdict": coalesce(*verdicts, when(score > 0.5, "block").otherwise("allow")),
        "host_words": coalesce(col(lookup_col)["host_words"], array()),
        "block_score": score,
    }
    parsed = joined.withColumns(
        {"host": parse_host_and_path()["host"], "path": parse_host_and_path()["path"]}
    )
    return parsed.withColumns(output_columns).drop(lookup_col)


def _tokenize_urls(
    addresses: DataFrame, word_counts: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return one row per ``word`` per ``address``, with its URL ``part`` and position ``place``."""
    path = coalesce(make_valid_utf8(try_url_decode("address.path")), "address.path")
    parts = create_map(lit("host"), col("address.host"), lit("path"), path)
    letter_runs = addresses.select(
        "address", explode(parts).alias("part", "text")
    ).select(
        "address",
        "part",
        posexplode(extract_letter_runs(col("text"))).alias("name_no", "name"),
    )
    segmentations = materialize(segment_names(letter_runs, word_counts, blocked_words))
    return (
        letter_runs.join(broadcast_if_small(segmentations), "name")
        .select(
            "address", "part", "name_no", posexplode("words").alias("word_no", "word")
        )
        .select("address", "part", struct("name_no", "word_no").alias("place"), "word")
    )


def _compute_block_scores(
    tokens: DataFrame, blocked_words: Sequence[str], smoothing: float
) -> DataFrame:
    """Fit naive Bayes and return ``host_words`` and ``block_score`` for each ``address``."""
    in_host = col("part") == "host"
    host_words = sort_array(collect_list(when(in_host, struct("place", "word"))))[
        "word"
    ]
    labels = materialize(
        tokens.groupBy("address")
        .agg(
            host_words.alias("host_words"),
            F.max(in_host & col("word").isin(*blocked_words)).alias("blocked"),
            collect_set(concat_ws(" ", "part", "word")).alias("terms"),
        )
        .withColumn("size", size("terms"))
    )
    terms = labels.select(
        "address", "host_words", "blocked", explode("terms").alias("term")
    )
    blocked = col("blocked")
    prior_odds, blocked_share = labels.agg(
        (count_if(blocked) + 1) / (count_if(~blocked) + 1),
        (zeroifnull(F.sum(when(blocked, col("size")))) + 1)
        / (zeroifnull(F.sum("size")) + 2),
    ).first()
    # Smooth in proportion to class size so that rare words do not favour the minority class.
    likelihood_ratio = (count_if(blocked) / blocked_share + smoothing) / (
        count_if(~blocked) / (1 - blocked_share) + smoothing
    )
    term_weights = materialize(
        terms.groupBy("term").agg(log(likelihood_ratio).alias("evidence"))
    )
    score = 1 / (1 + exp(-F.sum("evidence")) / prior_odds)
    weighted_terms = terms.join(broadcast_if_small(term_weights), "term")
    return weighted_terms.groupBy("address", "host_words").agg(
        score.alias("block_score")
    )
