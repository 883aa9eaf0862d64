"""Detect secrets in text and link related credential parts, using only built-in Spark functions.

A *strong* match is reported on its own. A *weak* one, such as a user name, a short password or an address, is harmless
alone and reported only with a complementary part nearby: a secret needs an identifier or an endpoint, and either of
those needs a secret. Nearby means in the same scope (paragraph) and at most ``reach`` characters away.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.documents import deduplicate_by_key, select_texts
from marketbars.operators.hints import with_column_computed_once
from marketbars.sources.scratch import materialize


class Role(StrEnum):
    """The part of a credential that a match represents."""

    IDENTIFIER = "identifier"
    SECRET = "secret"
    ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match that fails the ``must_hold`` regex is dropped, but still
    suppresses other matches of the same rule within its span.

    ``cue`` is a cheap prefilter that skips the search for most texts. It must be true for every text that ``pattern``
    matches, and is evaluated once per text even if several rules share it. A rule without one searches all texts.
    """

    kind: str
    role: Role
    pattern: str
    strong: bool = False
    must_hold: str | None = None
    cue: Callable[[Column], Column] | None = None


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_BASE64 = r"[A-Za-z0-9+/]"
# Patterns for the key in a key-value assignment, by rule kind.
_NAMES = {
    "assign": "(?i:password|passwd|secret|token|api_?key)",
    "login": "(?i:user(?:_?name|_?id)?|login|(?:client|account|key)_?id)",
    "password": "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key)",
    "host": "(?i:host(?:_?name)?|server|endpoint)",
}


def _has_assignment(text: Column) -> Column:
    """Check for a known key before each ``:`` or ``=``, using a lookbehind to avoid trying all keys at every position.

    A lookbehind must be bounded, so a separator preceded by two spaces always passes.
    """
    key_pattern = "|".join(_NAMES.values())
    assignment_pattern = (
        rf"""[:=](?<=[A-Za-z"'\x20].)(?<=(?:{key_pattern})["']?\x20?.|\x20\x20.)"""
    )
    return (text.contains(":") | text.contains("=")) & text.rlike(assignment_pattern)


def _has_base64_run(text: Column) -> Column:
    """Check for 24 consecutive base64 characters. Only every 24th offset is tested, since any such run covers one."""
    return text.rlike(rf"(?s)\A(?:.{{24}})*?{_BASE64}++(?<={_BASE64}{{24}})")


def _has_aws_key_prefix(text: Column) -> Column:
    return text.contains("AKIA")


def _has_url_scheme(text: Column) -> Column:
    return text.contains("://")


STRONG_RULES = (
    Rule(
        "assign",
        Role.SECRET,
        rf"{_NAMES['assign']}{_ASSIGNED}{_VALUE}+",
        strong=True,
        must_hold=rf"^[A-Za-z_]+{_ASSIGNED}{_VALUE}{{8}}",
        cue=_has_assignment,
    ),
    Rule(
        "access",
        Role.IDENTIFIER,
        r"AKIA[A-Z0-9]{12}[A-Z0-9]*",
        strong=True,
        cue=_has_aws_key_prefix,
    ),
    Rule(
        "hex", Role.SECRET, r"[0-9a-f]{32}[0-9a-f]*", strong=True, cue=_has_base64_run
    ),
)
WEAK_RULES = (
    Rule(
        "login",
        Role.IDENTIFIER,
        rf"{_NAMES['login']}{_ASSIGNED}[\w.@-]+",
        cue=_has_assignment,
    ),
    Rule(
        "password",
        Role.SECRET,
        rf"""{_NAMES["password"]}{_ASSIGNED}[^\s"',;]+""",
        cue=_has_assignment,
    ),
    Rule(
        "opaque",
        Role.SECRET,
        rf"{_BASE64}{{24}}{_BASE64}*={{0,2}}",
        must_hold=r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])",
        cue=_has_base64_run,
    ),
    Rule("userinfo", Role.SECRET, r"://[^\s:/@]+:[^\s/@]+@", cue=_has_url_scheme),
    Rule(
        "url",
        Role.ENDPOINT,
        r"""(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""",
        cue=_has_url_scheme,
    ),
    Rule(
        "host",
        Role.ENDPOINT,
        rf"{_NAMES['host']}{_ASSIGNED}[\w-]+\.[\w.-]+(?::\d+)?",
        cue=_has_assignment,
    ),
)
RULES = STRONG_RULES + WEAK_RULES

_SCOPE_BREAK = r"\n[\t\r\x20]*\n"
_SPANS = "array<struct<start: bigint, end: bigint, kind: string, role: string, strong: boolean, linked: boolean>>"


def _lookup_by_rule(values: Sequence) -> Column:
    return F.get(F.lit(list(values)), F.col("rule_no"))


def _find_candidate_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that match any rule, with a ``found`` array of each rule's matches followed by the scope breaks."""
    prefilters = {
        rule.cue: f"cue_{rule_no}" for rule_no, rule in enumerate(rules) if rule.cue
    }
    flagged = rows.select(
        "*",
        *(
            prefilter(F.col("text")).alias(name)
            for prefilter, name in prefilters.items()
        ),
    )

    def search(rule: Rule) -> Column:
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        return (
            F.when(F.col(prefilters[rule.cue]), matches).otherwise(F.array())
            if rule.cue
            else matches
        )

    candidates = with_column_computed_once(
        flagged, "found", F.array(*map(search, rules))
    ).filter(F.size(F.flatten("found")) > 0)
    scope_breaks = F.regexp_extract_all("text", F.lit(_SCOPE_BREAK), 0)
    return candidates.select(
        "doc_id", "text", F.array_append("found", scope_breaks).alias("found")
    )


def _extract_matches(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``match`` with its ``start`` and ``end`` offsets, treating scope breaks as an extra, final rule.

    Spark's functions do not return these offsets, so they are computed as running sums of match and gap lengths. Only
    texts with a match are split into gaps, and the shuffle carries gap lengths rather than gap text.
    """
    candidates = _find_candidate_rows(rows, rules)
    patterns = [rule.pattern for rule in rules]

    def zip_with_gaps(rule_no: int, pattern: str) -> Column:
        rule_matches = F.col("found")[rule_no]
        gap_lengths = F.transform(F.split("text", pattern), lambda gap: F.length(gap))
        return F.when(
            F.size(rule_matches) > 0,
            F.arrays_zip(gap_lengths.alias("gap"), rule_matches.alias("match")),
        )

    per_rule = F.array(
        *(
            zip_with_gaps(*indexed_pattern)
            for indexed_pattern in enumerate([*patterns, _SCOPE_BREAK])
        )
    )
    matches = candidates.select(
        "doc_id", F.posexplode(per_rule).alias("rule_no", "steps")
    )
    matches = matches.select(
        "doc_id", "rule_no", F.posexplode("steps").alias("step_no", "step")
    )
    matches = matches.filter("step.match IS NOT NULL").repartition("doc_id")
    window = (
        Window.partitionBy("doc_id", "rule_no")
        .orderBy("step_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = matches.withColumn(
        "end", F.sum(F.col("step.gap") + F.length("step.match")).over(window)
    )
    return with_end.select(
        "doc_id",
        "rule_no",
        "step.match",
        (F.col("end") - F.length("step.match")).alias("start"),
        "end",
    )


def _get_credential_parts(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return valid matches with their ``scope``, excluding weak matches inside a strong match of the same role."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    scope = F.count_if(F.col("rule_no") == len(rules)).over(doc_window)
    is_valid = F.col("rule_no") < len(rules)
    for rule_no, rule in enumerate(rules):
        if rule.must_hold:
            is_valid &= (F.col("rule_no") != rule_no) | F.col("match").rlike(
                rule.must_hold
            )
    parts = (
        _extract_matches(rows, rules)
        .withColumn("scope", scope)
        .filter(is_valid)
        .drop("match")
    )
    parts = parts.withColumn(
        "role", _lookup_by_rule([str(rule.role) for rule in rules])
    )
    parts = parts.withColumn("strong", _lookup_by_rule([rule.strong for rule in rules]))
    max_strong_end = F.max(F.when(F.col("strong"), F.col("end"))).over(
        Window.partitionBy("doc_id", "role").orderBy("start")
    )
    return (
        parts.withColumn("covered", max_strong_end)
        .filter("strong OR covered IS NULL OR covered < end")
        .drop("covered")
    )


def _filter_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the parts that have a complementary part in the same scope and within ``reach`` characters.

    The range join is a semi-join on bins of ``reach`` characters, so pairs are never materialized, even for a text with
    many matches.
    """

    def explode_bins(margin: int) -> DataFrame:
        first = F.col("start") - margin
        last = F.col("end") + margin
        bins = F.explode(
            F.sequence(F.floor(first / max(reach, 1)), F.floor(last / max(reach, 1)))
        )
        return parts.select(
            "*", bins.alias("cell"), first.alias("first"), last.alias("last")
        )

    left = explode_bins(0).alias("own")
    right = explode_bins(reach).alias("other")
    keys_match = " AND ".join(
        f"own.{key} = other.{key}" for key in ("doc_id", "scope", "cell")
    )
    is_complementary = f"(own.role = '{Role.SECRET}') = (other.role <> '{Role.SECRET}')"
    in_range = "own.first <= other.last AND other.first <= own.last"
    linked = left.join(
        right,
        F.expr(f"{keys_match} AND {is_complementary} AND {in_range}"),
        "left_semi",
    )
    return linked.select("doc_id", "rule_no", "start").distinct()


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """Return the credential ``spans`` for each ``doc_id``, sorted by start offset and then by the order of ``rules``.

    Each span has ``start`` and exclusive ``end`` as zero-based code point offsets, its rule's ``kind``, ``role`` and
    ``strong``, and whether it is ``linked`` to a complementary part. The full text is searched; null or empty text has
    no spans. Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the text that sorts last. Other columns
    are ignored, and empty input produces empty output.
    """
    rows = deduplicate_by_key(select_texts(docs))
    parts = materialize(_get_credential_parts(rows, rules))
    links = _filter_paired_parts(parts, reach).withColumn("linked", F.lit(True))
    findings = (
        parts.join(links, ["doc_id", "rule_no", "start"], "left")
        .fillna(False)
        .filter("strong OR linked")
    )
    kind = _lookup_by_rule([rule.kind for rule in rules]).alias("kind")
    ordered = F.array_sort(
        F.collect_list(
            F.struct("start", "rule_no", "end", kind, "role", "strong", "linked")
        )
    )
    spans = findings.groupBy("doc_id").agg(
        F.transform(ordered, lambda span: span.dropFields("rule_no")).alias("spans")
    )
    all_docs = rows.select("doc_id").join(spans, "doc_id", "left")
    return all_docs.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))
