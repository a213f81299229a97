"""Spark SQL expressions for candidate PII spans and the weak labelers that vote on them.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from riskloom.llm.sql_text import array, bind_variables, string_literal, prefix_scan

# Prior accuracy of each labeler, re-estimated from the corpus during fitting.
LABELERS = {
    "format": 0.85,
    "boundary": 0.95,
    "repetition": 0.95,
    "gazetteer": 0.8,
    "public_terms": 0.95,
    "cue": 0.9,
    "counter_cue": 0.95,
}

# Candidate features that the final classifier uses in addition to the votes.
TRAITS = {
    "any": "true",
    "assigned": r"before RLIKE '[:=]\\W{0,2}\\z'",
    "quoted": r"before RLIKE '[\\x22\\x27]\\z'",
    "opens_sentence": r"before RLIKE '(^|[.!?]\\s|\\n)\\z'",
    "grouped": "value RLIKE '[ ./-]'",
    "long": "length(value) >= 20",
}

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen
    Catherine Charles Christopher Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma
    Francisco François George Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel Maria
    María Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia
    Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Steven Susan Thomas Ursula William Wolfgang
""".split()

# Words indicating that a capitalised phrase names a public entity rather than a person.
PUBLIC_TERMS = """
    Airport Association Award Bank Church College Company Foundation Hospital Institute License
    Museum Public School Software Station University Version
""".split()

# Context words indicating that the following number or token is a non-personal identifier.
NEGATIVE_CUES = (
    "build checksum commit hash invoice isbn md5 order serial sha256 version".split()
)

# Words allowed between a cue and the candidate span.
_FILLER_WORDS = "address at is me no number of on to us was".split()
_CONTEXT_CHARS = 40
_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"


def _regex_alternation(terms: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, terms))})"


def _is_card_number() -> str:
    """Build a SQL predicate for values with 16 to 19 digits that pass the Luhn check."""
    term = "if(n % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))"
    terms = f"transform(split(reverse(digits), ''), (digit, n) -> {term})"
    checksum = f"aggregate({terms}, 0, (total, term) -> total + int(term))"
    return bind_variables(
        f"length(digits) IN (16, 17, 18, 19) AND {checksum} % 10 = 0",
        digits=_DIGITS_SQL,
    )


@dataclass(frozen=True)
class PiiType:
    """A PII type whose candidates are the leftmost non-overlapping matches of ``pattern``.

    Patterns are possessive and anchored at the start of a run. This does not change the matches,
    but prevents quadratic backtracking and regex stack overflows on long runs.

    Attributes:
        needs: a cheap SQL prefilter that must be true for the text to contain a match.
        check: an optional SQL predicate on ``value``. If set, matches that pass are base spans,
            which count as PII regardless of the votes, and all other matches are dropped.
        strict: a regex matching only well-formed values.
        gazetteer: a regex matching values that contain a known name, domain or prefix.
        cues: context words that typically precede this PII type.
    """

    name: str
    pattern: str
    needs: str = "has_digit"
    check: str | None = None
    strict: str | None = None
    gazetteer: str | None = None
    cues: Sequence[str] = ()


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(whole, '@')",
        check="true",
        strict=r"\.[A-Za-z]{2,}\z",
        gazetteer=r"(?i)@(aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo)",
        cues=("contact", "e-mail", "email", "mail", "write"),
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check="forall(split(value, '[.]'), part -> ifnull(try_cast(part AS int) <= 255, false))",
        strict=r"^([1-9][0-9]*|0)(\.([1-9][0-9]*|0)){3}\z",
        cues=("client", "from", "host", "ip", "login"),
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=_is_card_number(),
        strict=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        gazetteer=r"^(2[2-7]|35|4|5[1-5]|6011|62|65)",
        cues=("card", "credit", "debit", "mastercard", "visa"),
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=bind_variables(
            "n_digits >= 8 AND n_digits <= 15", n_digits=f"length({_DIGITS_SQL})"
        ),
        strict=r"^\+[1-9]([ ().-]{0,2}[0-9]){7,14}\z",
        gazetteer=r"^\+(1|33|34|41|43|44|49|52|61)",
        cues=("call", "fax", "mobile", "phone", "tel"),
    ),
    PiiType(
        "number",
        r"\(?[0-9](?:[ ().-]{0,2}[0-9]){8,}+",
        strict=r"^([0-9]{3}-[0-9]{2}-|(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-])[0-9]{4}\z",
        cues=(
            "account",
            "call",
            "card",
            "fax",
            "mobile",
            "passport",
            "phone",
            "ssn",
            "tel",
        ),
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?:(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+|(?<=[:=] ?[\"']?)\w[^\s\"']{5,}+)",
        needs="has_digit OR contains(whole, '=') OR contains(whole, ':')",
        strict=r"^(?=.*[0-9])(?=.*[A-Za-z])[\w-]{32,}+\z",
        gazetteer=r"^(AIza|AKIA|ghp_|glpat-|sk[-_]|xox[bp]-)",
        cues=("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!Dear|Mr|Mrs|Ms|Dr)(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}+",
        needs="true",
        gazetteer=rf"(^| ){_regex_alternation(GIVEN_NAMES)} ",
        cues=(
            "dear",
            "dr",
            "frau",
            "herr",
            "mme",
            "mr",
            "mrs",
            "ms",
            "name",
            "prof",
            "sr",
            "sra",
        ),
    ),
    PiiType(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,3}}+",
        gazetteer=r" (Avenue|Boulevard|Drive|Lane|Road|Street)\b",
        cues=("address", "live", "lives", "resides"),
    ),
    PiiType(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        cues=("birth", "birthday", "born", "dob"),
    ),
)


def build_candidates_sql(text_sql: str, kinds: Sequence[PiiType] = PII_TYPES) -> str:
    """Build SQL for an array of candidate spans.

    Each has ``kind`` (an index into ``kinds``), ``start``, ``stop``, ``base``, ``votes`` and
    ``traits``.
    """
    arrays_sql = ", ".join(
        _build_type_candidates_sql(kind, index) for index, kind in enumerate(kinds)
    )
    return bind_variables(
        f"concat({arrays_sql})",
        whole=f"ifnull({text_sql}, '')",
        has_digit="whole RLIKE '[0-9]'",
    )


def _build_type_candidates_sql(kind: PiiType, index: int) -> str:
    """Build SQL for the candidate spans of one PII type.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """
    pattern = string_literal(kind.pattern)
    fields = {
        "kind": index,
        "start": "stops[n + 1] - length(value)",
        "stop": "stops[n + 1]",
        "base": kind.check is not None,
        "votes": array(_build_vote_expressions(kind)[labeler] for labeler in LABELERS),
        "traits": array(f"int({condition})" for condition in TRAITS.values()),
    }
    candidate = bind_variables(
        f"named_struct({', '.join(f'{string_literal(name)}, {sql}' for name, sql in fields.items())})",
        before=f"lower(substr(gaps[n], greatest(length(gaps[n]) - {_CONTEXT_CHARS}, 0) + 1))",
        behind="substr(gaps[n + 1], 1, 1)",
    )
    candidates = f"transform(matches, (value, n) -> if({kind.check or 'true'}, {candidate}, NULL))"
    segment_lengths = (
        "transform(matches, (value, n) -> length(gaps[n]) + length(value))"
    )
    valid_candidates = bind_variables(
        f"filter({candidates}, candidate -> candidate IS NOT NULL)",
        gaps=f"split(whole, {pattern})",
        stops=prefix_scan(segment_lengths, "so_far + item"),
    )
    return bind_variables(
        f"if(size(matches) > 0, {valid_candidates}, array())",
        matches=f"if({kind.needs}, regexp_extract_all(whole, {pattern}, 0), array())",
    )


def _build_vote_expressions(kind: PiiType) -> dict[str, str]:
    def matches_regex(expr: str, regex: str | None) -> str:
        return f"int({expr} RLIKE {string_literal(regex)})" if regex else "0"

    def follows_cue(cues: Sequence[str]) -> str:
        cue_pattern = rf"(?<![a-z]){_regex_alternation(cues)}\W+({_regex_alternation(_FILLER_WORDS)}\W+){{0,2}}\z"
        return matches_regex("before", cue_pattern if cues else None)

    return {
        "format": matches_regex("value", kind.strict),
        "boundary": "-"
        + matches_regex("concat(substr(before, -1), behind)", r"[\p{L}\p{N}+/_]"),
        "repetition": "-"
        + matches_regex("value", r"^(\S++)( \1)++\z|^(.)(?:\3|\W)++\z"),
        "gazetteer": matches_regex("value", kind.gazetteer),
        "public_terms": "-"
        + matches_regex("value", rf"(^| ){_regex_alternation(PUBLIC_TERMS)}( |\z)"),
        "cue": follows_cue(kind.cues),
        "counter_cue": "-" + follows_cue(NEGATIVE_CUES),
    }
