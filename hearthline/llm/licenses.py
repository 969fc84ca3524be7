"""Rule-based license detection using only built-in DataFrame functions, with no shuffle.

Each text is tokenized into words, and a keyword prefilter selects the candidate rules. Every match of those rules is
extracted, then overlapping detections are resolved by containment and rule priority.
"""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log2,
    map_keys,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from hearthline.llm.license_rules import RULES, LicenseRule
from hearthline.llm.tables import doc_id

# All non-alphanumeric ASCII characters. Everything else, including non-ASCII, is treated as a word character.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_RULE_TYPE = "struct<priority:int, label:string, pattern:string, confidence:double>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``detections``, in text order, for each input row.

    A detection has its rule's ``priority`` (index in ``rules``), ``label`` and ``confidence``, a zero-based word
    span from ``start`` to ``end`` (exclusive), and a ``suppressed`` flag. Detections contained in another are
    suppressed first; for identical spans, the earlier rule wins. Any remaining detection is suppressed if it
    overlaps another remaining detection from an earlier rule.

    Texts are not truncated. Null and empty texts have no words or detections, a null ``doc_id`` is preserved,
    duplicate rows get identical results, and empty input returns no rows.
    """
    normalized = translate(
        coalesce("text", lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    words_df = documents.select(
        doc_id(), array_remove(split(normalized, " "), "").alias("words")
    )
    candidates_df = words_df.withColumn("rules", _prefilter_rules(col("words"), rules))
    padded_text = when(
        size("rules") > 0, concat(lit(" "), array_join("words", " "), lit(" "))
    )
    matches = _let(
        padded_text,
        lambda text: flatten(transform("rules", lambda rule: _matches(text, rule))),
    )
    return candidates_df.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        _let(sort_array(matches), _mark_suppressed).alias("detections"),
    )


def format_labels(detections: Column) -> Column:
    """Return the distinct labels of ``detections`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(detections["label"])), ",")


def _prefilter_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules with a keyword in ``words``. The lookup map is embedded in the query plan as a literal."""
    rules_by_keyword: dict[str, list[dict]] = {}
    for priority, rule in enumerate(rules):
        entry = {
            **rule._asdict(),
            "priority": priority,
            "pattern": f" (?:{rule.pattern})(?= )",
        }
        for keyword in entry.pop("keywords"):
            rules_by_keyword.setdefault(keyword, []).append(entry)
    rule_map = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )
    matched_keywords = array_intersect(words, map_keys(rule_map))
    return array_distinct(
        flatten(transform(matched_keywords, lambda keyword: rule_map[keyword]))
    )


def _matches(text: Column, rule: Column) -> Column:
    """Return all matches of ``rule`` as structs that sort by start, then descending length, then priority.

    Every word in ``text`` is preceded by a space, so word offsets are computed by counting the spaces in the
    matches and in the gaps between them.
    """

    def count_spaces(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def build_match(length: Column, end: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            (-length).alias("shortness"),
            rule["priority"].alias("priority"),
            end.alias("end"),
            rule["label"].alias("label"),
            rule["confidence"].alias("confidence"),
        )

    def locate_matches(lengths: Column) -> Column:
        gaps = F.slice(split(text, rule["pattern"]), 1, size(lengths))
        end_deltas = zip_with(
            gaps, lengths, lambda gap, length: count_spaces(gap) + length
        )
        return zip_with(
            lengths,
            _prefix_scan(end_deltas, lambda left, right: left + right),
            build_match,
        )

    return _let(
        transform(regexp_extract_all(text, rule["pattern"], 0), count_spaces),
        locate_matches,
    )


def _mark_suppressed(matches: Column) -> Column:
    """Flag the sorted ``matches`` that are contained in another match or overlap a higher-priority one."""

    def with_suppressed(x: Column, suppressed: Column) -> Column:
        fields = [
            x[name].alias(name)
            for name in ("start", "end", "priority", "label", "confidence")
        ]
        return struct(*fields, suppressed.alias("suppressed"))

    def mark_contained(max_ends: Column) -> Column:
        return transform(
            matches,
            lambda x, i: with_suppressed(
                x, coalesce(get(max_ends, i - 1), lit(0)) >= x["end"]
            ),
        )

    def mark_overlapping(outermost: Column) -> Column:
        def overlaps_higher_priority(x: Column, i: Column) -> Column:
            # Starts and ends are strictly increasing here, so at most `length` neighbors per side can overlap.
            length = x["end"] - x["start"]
            neighbors = F.slice(
                outermost, greatest(i + 1 - length, lit(1)), 2 * length + 1
            )
            higher_priority = F.filter(
                neighbors, lambda other: other["priority"] < x["priority"]
            )
            return exists(
                higher_priority,
                lambda other: (other["start"] < x["end"]) & (x["start"] < other["end"]),
            )

        return transform(
            outermost, lambda x, i: with_suppressed(x, overlaps_higher_priority(x, i))
        )

    def resolve_overlaps(detections: Column) -> Column:
        outermost = _let(
            F.filter(detections, lambda x: ~x["suppressed"]), mark_overlapping
        )
        return sort_array(
            concat(outermost, F.filter(detections, lambda x: x["suppressed"]))
        )

    return _let(
        _let(_prefix_scan(matches["end"], greatest), mark_contained), resolve_overlaps
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the cumulative sum or maximum of non-negative ``numbers``.

    Uses a Hillis-Steele scan, which is O(n log n); appending to an accumulator array would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return _let(numbers.cast("array<int>"), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]
