"""Extraction of candidate PII spans, and the labeling functions that vote on them.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). Individual labelers may be noisy.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Valid matches of these kinds are always treated as PII, regardless of labeler votes.
BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common top-level domains, calling codes, card issuer prefixes, IBAN country codes,
# given names, street types, and stopwords that rule out a personal name.
_DOMAINS = _words(
    "com org net edu gov io info de fr es it nl uk ca au ch at in br jp cn ru"
)
_CALLING_CODES = tuple(
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91".split()
)
_ISSUERS = tuple("4 51 52 53 54 55 22 27 30 34 35 36 37 38 6011 62 65".split())
_ACCOUNT_COUNTRIES = _words("AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE")
_GIVEN_NAMES = _words(
    """alex alice ana andrew anna anne antonio barbara carlos carmen charles claire daniel david
    elena elizabeth emily emma george hans helen isabel james jane jean jennifer john jose joseph
    juan julia karen klaus laura linda lisa luis maria marie mark martin mary michael mohammed
    patricia paul peter pierre richard robert sarah sophie stefan susan thomas wei william"""
)
_STREET_TYPES = _words(
    "street st road rd avenue ave lane ln drive boulevard blvd court place way"
)
_NAME_STOPWORDS = _words(
    """the of and a to in is it on for with as by at from this that der die das und le la les de
    des et el los las y public general license company street road avenue university"""
)

# Context words that precede non-personal identifiers and names.
_NON_PII_CUES = _words(
    "version release build order invoice isbn serial part model ticket item licensed chapter page"
)
_PLACEHOLDER = re.compile(
    r"(\d)(?:\D*+\1)++|127\..*|123\D?45\D?6789|(?:no-?reply|info|admin)\b.*"
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str, valid_lengths: range) -> bool:
    digits = _extract_digits(value)[::-1]
    weighted = (sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits))
    return len(digits) in valid_lengths and sum(weighted) % 10 == 0


def _passes_iban_checksum(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _is_date(value: str) -> bool:
    low, high, year = sorted(map(int, re.findall("[0-9]+", value)))
    return 1 <= low <= 12 and high <= 31 and 1900 <= year <= 2100


def _has_known_domain(value: str) -> bool:
    return re.split(r"\W", value.lower())[-1] in _DOMAINS


def _has_known_issuer(value: str) -> bool:
    return value.startswith(_ISSUERS)


def _lowercase_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


@dataclass(frozen=True, eq=False)
class PiiKind:
    """Detection and validation rules for one kind of PII. Group 1 of `pattern` captures the span.

    `needs` is a prefilter regex that the text must match before `pattern` is tried. `strict` is the
    canonical format, `valid` validates the digits, `listed` performs a gazetteer lookup, and `cues`
    are context words that often precede the span.
    """

    name: str
    needs: str
    pattern: str
    cues: frozenset[str]
    strict: str | None = None
    valid: Callable[[str], bool] | None = None
    listed: Callable[[str], bool | None] | None = None
    needs_cue: bool = False

    @property
    def is_base(self) -> bool:
        return self.name in BASE_KINDS


_EMAIL_CUES = _words("email mail contact write reach")
_CARD_CUES = _words("card credit debit visa mastercard payment")
_PHONE_CUES = _words("phone call tel mobile fax telefon téléphone teléfono")
_TITLE = r"(?:Mrs?|Ms|Mx|Dr|Prof)\.? "

KINDS = (
    PiiKind(
        "email",
        "@",
        # The second alternative consumes runs that are not addresses, keeping the search linear.
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        _EMAIL_CUES,
        strict=r"[a-z][\w.+-]+@[\w.-]+\.[a-z]{2,}",
        listed=_has_known_domain,
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        _words("ip address host client login"),
        strict=r"[1-9]\d{1,2}(?:\.\d{1,3}){3}",
        valid=lambda value: all(
            int(p.lstrip("0")[:4] or 0) <= 255 for p in value.split(".")
        ),
    ),
    PiiKind(
        "card",
        "[0-9]",
        r"([0-9](?:[\x20-]?[0-9]){15,}+)",
        _CARD_CUES,
        strict=r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}",
        valid=lambda value: _passes_luhn(value, range(16, 20)),
        listed=_has_known_issuer,
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"(\+[0-9][\x20().0-9-]+[0-9])",
        _PHONE_CUES,
        strict=r"\+\d{1,3} ?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}",
        valid=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        listed=lambda value: value[1:].startswith(_CALLING_CODES),
    ),
    PiiKind(
        "spelled_email",
        r"at[\])]",
        r"\b([\w.]{1,64} ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+)",
        _EMAIL_CUES,
        strict=r".*[\[(]dot[\])] ?[a-z]{2,4}",
        listed=_has_known_domain,
    ),
    PiiKind(
        "short_card",
        "[0-9]",
        r"(?<![0-9+])(?<![0-9][ -])([0-9](?:[ -]?[0-9]){12,14})(?![ -]?[0-9])",
        _CARD_CUES,
        strict=r"\d{4}[ -]\d{6}[ -]\d{4,5}",
        valid=lambda value: _passes_luhn(value, range(13, 16)),
        listed=_has_known_issuer,
    ),
    PiiKind(
        "local_phone",
        "[0-9]",
        r"(?<![0-9])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4})(?![0-9])",
        _PHONE_CUES,
        strict=r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    ),
    PiiKind(
        "national_id",
        "[0-9]",
        r"(?<![0-9-])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9-])",
        _words("ssn social security taxpayer"),
        strict=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    PiiKind(
        "bank_account",
        "[0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _words("iban account bank transfer konto compte cuenta"),
        valid=_passes_iban_checksum,
        listed=lambda value: value[:2] in _ACCOUNT_COUNTRIES,
    ),
    PiiKind(
        "birth_date",
        "[0-9]",
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        _words("born birth birthday dob geboren née né nacido nacida"),
        listed=lambda value: None if _is_date(value) else False,
        needs_cue=True,
    ),
    PiiKind(
        "address",
        "[0-9]",
        r"\b([0-9]{1,5}(?: [A-Z][a-z]++){2,4})",
        _words("address lives live living resides ship deliver"),
        listed=lambda value: _lowercase_words(value)[-1] in _STREET_TYPES,
    ),
    PiiKind(
        "name",
        r"[A-Z](?:[a-z]++|(?<=[MDP])(?:rs?|s|x|rof)\.) [A-Z]",
        r"\b(?!Dear |Hello |Contact |Call )"
        rf"((?:{_TITLE}|[A-Z][a-z]++ )[A-Z][a-z]++(?: [A-Z][a-z]++)?)",
        _words("dear hello name named signed contact call regards sincerely"),
        strict=_TITLE + ".*",
        listed=lambda v: (
            None if re.match(_TITLE, v) else v.split()[0].lower() in _GIVEN_NAMES
        ),
    ),
)


class Candidate(NamedTuple):
    """A candidate PII span with its surrounding context."""

    kind: PiiKind
    start: int
    value: str
    before: str
    after: str

    @property
    def end(self) -> int:
        return self.start + len(self.value)

    @property
    def is_certain(self) -> bool:
        return self.kind.is_base and _vote_on_checksum(self) >= 0


def candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each kind, ordered by kind and start offset."""
    prefilter_hits = {
        regex for regex in {kind.needs for kind in KINDS} if re.search(regex, text)
    }
    for kind in KINDS:
        for match in (
            re.finditer(kind.pattern, text) if kind.needs in prefilter_hits else ()
        ):
            if match[1]:
                start, end = match.span(1)
                before = text[max(0, start - _CONTEXT_CHARS) : start]
                yield Candidate(
                    kind, start, match[1], before, text[end : end + _CONTEXT_CHARS]
                )


def _to_vote(is_pii: bool | None) -> int:
    return 0 if is_pii is None else 1 if is_pii else -1


def _vote_on_format(span: Candidate) -> int:
    return int(bool(span.kind.strict and re.fullmatch(span.kind.strict, span.value)))


def _vote_on_checksum(span: Candidate) -> int:
    return _to_vote(span.kind.valid and span.kind.valid(span.value))


def _vote_on_gazetteer(span: Candidate) -> int:
    return _to_vote(span.kind.listed and span.kind.listed(span.value))


def _vote_on_placeholder(span: Candidate) -> int:
    if span.kind.name != "name":
        return -bool(_PLACEHOLDER.fullmatch(span.value))
    words = _lowercase_words(span.value)
    return -(len(set(words)) < len(words) or not _NAME_STOPWORDS.isdisjoint(words))


def _vote_on_context_cue(span: Candidate) -> int:
    return (
        -span.kind.needs_cue
        if span.kind.cues.isdisjoint(_lowercase_words(span.before))
        else 1
    )


def _vote_on_non_pii_cue(span: Candidate) -> int:
    return -(not _NON_PII_CUES.isdisjoint(_lowercase_words(span.before)[-3:]))


def _vote_on_word_boundary(span: Candidate) -> int:
    return -(span.before[-1:].isalnum() or span.after[:1].isalnum())


# Two regex-based, two gazetteer-based and three context-based labelers.
LABELERS = (
    _vote_on_format,
    _vote_on_checksum,
    _vote_on_gazetteer,
    _vote_on_placeholder,
    _vote_on_context_cue,
    _vote_on_non_pii_cue,
    _vote_on_word_boundary,
)

# Features passed to the final classifier in addition to the votes.
SPAN_FEATURES: tuple[Callable[[Candidate], bool], ...] = (
    lambda span: span.before.rstrip(" ")[-1:] in ".!?\n",
    lambda span: span.before.rstrip(" ").endswith((":", "=")),
    lambda span: span.after[:1] in ".,;\n",
    lambda span: "@" in span.before + span.after,
)
