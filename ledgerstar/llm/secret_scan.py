"""Detect and redact credentials with built-in Spark functions, using a trigram index to prefilter documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgerstar.llm.frames import doc_key, prepare_join_side, let, text_or_empty
from ledgerstar.llm.trigrams import (
    MATCH_ALL,
    case_folded_text,
    find_matching_keys,
    build_trigram_postings,
    build_trigram_query,
)
from ledgerstar.sources.scratch import materialized

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex, which must never match the empty string.

    A match is discarded if its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of common credential types.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*-----)?",
    ),
    SecretRule("github", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abp]-[A-Za-z0-9-]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{6,}@"),
)


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling; appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), floor(log2(size)).cast("int")), values, scan_step)


def _find_match_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the rule's leftmost non-overlapping matches, with offsets from cumulative match and gap lengths."""
    pattern = lit(rule.pattern)

    def to_span(match: Column, end: Column) -> Column:
        return struct(end - length(match), lit(rule_id), end, lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = zip_with(matches, _prefix_sums(deltas, F.size(matches)), to_span)
        if rule.min_length:
            values = regexp_extract_all(text, pattern, rule.group)
            spans = array_compact(
                zip_with(
                    spans, values, lambda s, v: when(length(v) >= rule.min_length, s)
                )
            )
        return when(F.size(matches) > 0, spans.cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def _combine_spans(spans: Sequence[Column]) -> Column:
    return sort_array(
        flatten(array_compact(array(lit(None).cast(_SPANS_TYPE), *spans)))
    ).alias("secrets")


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its detected ``secrets``."""
    text = text_or_empty("row.text")
    row = struct("*").alias("row")
    spans = {
        str(rule_id): _find_match_spans(text, rule, rule_id)
        for rule_id, rule in enumerate(rules)
    }
    queries = {
        name: query
        for name, rule in zip(spans, rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    unindexed = [
        rule_spans for name, rule_spans in spans.items() if name not in queries
    ]
    if not queries:
        return docs.select(row).select("row", _combine_spans(unindexed))

    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    if index is None:
        index = materialized(build_trigram_postings(docs, query_trigrams))
    posting_counts = dict(
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("trigram")
        .count()
        .collect()
    )

    # Every candidate appears in one of these short posting lists, so all other documents can skip the join.
    cover = lit(
        sorted(
            set().union(
                *(query.rarest_cover(posting_counts) for query in queries.values())
            )
        )
    )
    is_candidate = let(
        case_folded_text(),
        lambda folded: exists(
            cover.cast("array<string>"), lambda t: folded.contains(t)
        ),
    )
    indexed = [when(array_contains("satisfies", name), spans[name]) for name in queries]
    candidates = (
        docs.filter(is_candidate)
        .select(doc_key(), row)
        .join(prepare_join_side(find_matching_keys(index, queries)), "key", "left")
    )
    non_candidates = docs.filter(~is_candidate).select(row)
    return candidates.select("row", _combine_spans(indexed + unindexed)).union(
        non_candidates.select("row", _combine_spans(unindexed))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``start``, ``rule``, ``end``, ``kind``) spans, per document.

    Rules with required trigrams run only on the candidates selected by a trigram index; other rules run
    on every document. ``index`` may be the stored output of ``build_trigram_postings`` for the same
    documents. If omitted, the posting lists that the rules need are built first.

    Offsets are zero-based code point positions, and ends are exclusive. Spans from the same rule never
    overlap; spans from different rules may. They are sorted by start, then by position in ``rules``.
    Null or empty text has no spans, and duplicate rows get identical results.
    """
    scanned = _scan_documents(docs.select("doc_id", "text"), rules, index)
    return scanned.select(col("row.doc_id").cast("bigint").alias("doc_id"), "secrets")


def _redact_spans(text: Column, secrets: Column, placeholder: str) -> Column:
    """Replace each group of overlapping or adjacent spans in ``text`` with a single placeholder."""
    # With starts and ends sorted independently, each uncovered gap lies between an end and the next start.
    ends = concat(array(lit(0)), sort_array(secrets["end"]))
    starts = concat(secrets["start"], array(length(text)))
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("size")),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(secrets))
    )

    def extract_unredacted_parts(utf32: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. Prepend a BOM because decoding strips one.
        bom = lit("\ufeff".encode("utf-32-be"))
        parts = transform(
            gaps,
            lambda gap: concat(bom, substr(utf32, 4 * gap["at"] + 1, 4 * gap["size"])),
        )
        return transform(parts, lambda part: decode(part, "UTF-32"))

    return array_join(
        let(encode(text, "UTF-32"), extract_unredacted_parts), placeholder
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace every span detected by ``find_secrets`` with ``placeholder``, preserving all rows and columns.

    Rows without secrets, including those with null text, are unchanged. For redacted rows, ``n_chars``
    is recomputed if the column exists.
    """
    redacted = when(
        F.size("secrets") > 0,
        _redact_spans(text_or_empty("row.text"), col("secrets"), placeholder),
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(n_chars, "row.n_chars"))
    return (
        _scan_documents(docs, rules, None)
        .withColumn("redacted", redacted)
        .select(row.alias("row"))
        .select("row.*")
    )
