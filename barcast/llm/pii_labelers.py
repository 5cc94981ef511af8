"""Column expressions for extracting candidate PII spans and applying labeling functions to them.

Each candidate has a ``kind``, ``start`` and ``end`` offsets in code points, a ``value``, its
lowercased left context (``before``), and a ``valid`` flag from strict validation for its kind.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.llm.expressions import bind, prefix_scan

CONTEXT_CHARS = 40

# Gazetteers: common given names, words found in titles and organisation names, and prefixes of
# payment card numbers and widely used access keys.
GIVEN_NAMES = """
    Ahmed Alice Ana Anna Antonio Carlos Carmen Charles Daniel David Elena Elizabeth Emily Emma
    Fatima Hans James Jane Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Maria María
    Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia
    Sophie Susan Thomas Wei William Yuki
""".split()
IMPERSONAL_WORDS = """
    Avenue Bank City Commons Company Corporation Foundation General Inc Institute License Ltd
    National Public Road States Street The United University
""".split()
CARD_ISSUERS = ("2[2-7]", "3[47]", "4", "5[1-5]", "6011", "65")
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xox[bp]-")

# Context keywords that precede each kind of PII, and those that precede non-PII identifiers.
CUES = {
    "email": "contact|e-?mail|mailto|write to",
    "ip": "address|client|host|ip|login from",
    "card": "amex|card|carte|karte|mastercard|tarjeta|visa",
    "phone": "call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "national_id": "insurance|social security|ssn|taxpayer",
    "secret": "api_?key|bearer|key|password|secret|token",
    "name": "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name is|señor|señora|signed",
}
NON_PII_CUES = (
    "build|checksum|commit|invoice|isbn|md5|order|release|serial|sha[0-9]*|version"
)
# Matches the entire text between two list items.
LIST_SEPARATOR = r"^[,;]?\s(?:(?:and|et|o|oder|or|ou|und|y)\s)?\z"

KINDS = tuple(CUES)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9]){11,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_LOCAL_PHONE = (
    r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
)
_NATIONAL_ID = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_SECRET = r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++"
_NAME = (
    r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++(?= \p{Lu})"
    rf"(?<!\b(?iu:{CUES['name']}))(?: \p{{Lu}}\p{{Ll}}++){{1,2}}"
)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in non-null text. Matches of the same pattern never overlap."""

    def search(has_digit: Column) -> Column:
        detectors = [
            ("email", _EMAIL, text.contains("@"), lambda _: F.lit(True)),
            ("ip", _IP, has_digit, _is_ip_address),
            ("card", _CARD, has_digit, _is_card_number),
            (
                "phone",
                _PHONE,
                has_digit,
                lambda value: F.length(_digits(value)).between(9, 15),
            ),
            ("phone", _LOCAL_PHONE, has_digit, _always_false),
            ("national_id", _NATIONAL_ID, has_digit, _always_false),
            ("secret", _SECRET, has_digit, _always_false),
            ("name", _NAME, F.lit(True), _always_false),
        ]
        matches = [
            F.when(prefilter, _find_matches(text, kind, pattern, is_valid))
            for kind, pattern, prefilter, is_valid in detectors
        ]
        return F.flatten(F.array_compact(F.array(*matches)))

    return bind(text.rlike("[0-9]"), search)


def _find_matches(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return a candidate span for each match of ``pattern``, or null if there are none.

    Spark does not return match offsets, so they are computed by summing gap and match lengths.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                values[i].alias("value"),
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).alias("before"),
                is_valid(values[i]).alias("valid"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length), build_span
        )

    def build_spans_or_null(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(F.split(text, pattern), lambda gaps: build_spans(values, gaps)),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_null)


def _always_false(_: Column) -> Column:
    return F.lit(False)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Check whether a field of the span matches the pattern for its kind."""
    matches = F.lit(False)
    for kind, pattern in patterns.items():
        matches |= (span.kind == kind) & span[field].rlike(pattern)
    return matches


def _vote(personal: Column | bool = False, harmless: Column | bool = False) -> Column:
    return F.when(F.lit(personal), 1).when(F.lit(harmless), -1).otherwise(0)


def _any_of(words) -> str:
    return f"(?:{'|'.join(words)})"


def labeler_votes(span: Column) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain."""
    format_patterns = {
        "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        "phone": r"(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
        "national_id": "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    }
    invalid_patterns = {"ip": "", "phone": r"^\+", "card": "^(?:[ -]?[0-9]){20}"}
    placeholders = {
        "card": r"^([0-9])(?:[ -]?\1)*+$",
        "ip": r"^(0|127|255)\.",
        "secret": "(?i)example|xxxx|your",
        "name": r"^(\p{L}+) \1(?!\p{L})",
    }
    prefixes = {
        "card": f"^{_any_of(CARD_ISSUERS)}",
        "secret": f"^{_any_of(KEY_PREFIXES)}",
    }
    cue_pattern = r"\b(?:{})\b\W{{0,6}}(?:\w+\W{{1,6}})?\z".format
    # A mistyped card number is still PII, but only digit grouping, a context cue or appearing in
    # a list distinguishes it from any other long number.
    is_plain_number = (
        _matches_kind_pattern(span, "value", {"card": r"^[0-9]++\z"})
        & ~span.valid
        & ~span.before.rlike(f"{cue_pattern(CUES['card'])}|{LIST_SEPARATOR}")
    )
    has_standard_format = (
        _matches_kind_pattern(span, "value", format_patterns) & ~is_plain_number
    )
    return {
        "strict_format": _vote(
            span.valid,
            _matches_kind_pattern(span, "value", invalid_patterns) | is_plain_number,
        ),
        "usual_layout": _vote(has_standard_format, span.kind == "card"),
        "placeholder": _vote(
            harmless=_matches_kind_pattern(span, "value", placeholders)
        ),
        "known_prefix": _vote(_matches_kind_pattern(span, "value", prefixes)),
        "given_name": _vote(
            _matches_kind_pattern(
                span, "value", {"name": f"(?:^| ){_any_of(GIVEN_NAMES)} "}
            ),
            (span.kind == "name") & ~span.before.rlike(cue_pattern(CUES["name"])),
        ),
        "impersonal_word": _vote(
            harmless=_matches_kind_pattern(
                span, "value", {"name": rf"\b{_any_of(IMPERSONAL_WORDS)}\b"}
            )
        ),
        "personal_cue": _vote(
            _matches_kind_pattern(
                span, "before", {k: cue_pattern(cue) for k, cue in CUES.items()}
            )
        ),
        "harmless_cue": _vote(harmless=span.before.rlike(cue_pattern(NON_PII_CUES))),
    }


def shape_features(span: Column) -> dict[str, Column]:
    """Return binary features no labeler uses, so the classifier can generalise beyond the votes."""
    features = {f"is_{kind}": span.kind == kind for kind in KINDS} | {
        "assigned": span.before.rlike(r"""[:=]\s*["']?\z"""),
        "opens_sentence": span.before.rlike(r"(?:^|[.!?] |\n)\z"),
        "long": F.length(span.value) >= 24,
        "separated": span.value.rlike("[0-9][ -][0-9]"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
