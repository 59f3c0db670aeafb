"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the characters and words that any match must hold:
at-signs, plus signs, digits, schemes and account cues. At each anchor a small
parser reads outwards to the boundaries of the address, number or account and
checks it. A match that fails its check is passed over as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from readerly.llm.texts import SPANS, ordered, with_text_column

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login_url")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]+")
FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:[ ]?(?:no|nr|number)\b\.?)?[ ]?[:=#]?[ ]?([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.I | re.A)
# Characters of an account number by country; other countries' numbers may end at any word.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
SHORTEST_ACCOUNT = min(ACCOUNT_LENGTHS.values())
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,30}$")
LOGIN = re.compile(r"[^\s/?#@]{1,200}@[A-Za-z0-9.-]+(?::[0-9]+)?")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_iban(account: str) -> bool:
    """The remainder of the rearranged account, letters as two digits, is 1."""
    plain = account.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


# Each parser gets the text, the anchor's start and end, and where the last match
# of its kind ended. It returns the found span, or None, and where to go on.


def _email(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    start = at
    while start > done and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, end) if start < at else None
    return (("email", start, domain.end()), domain.end()) if domain else (None, done)


def _ip(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = FOUR_NUMBERS.match(text, at)
    if not found:
        return None, NUMBER.match(text, at).end()
    parts = [p.lstrip("0") or "0" for p in found.groups()]
    valid = all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return ("ip", at, found.end()) if valid else None, found.end()


def _card(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = SPACED_DIGITS.match(text, at)
    if not found:
        return None, end
    digits = _digits(found.group())
    valid = 14 <= len(digits) <= 19 and passes_luhn(digits)
    return ("card", at, found.end()) if valid else None, found.end()


def _phone(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    found = PHONE.match(text, at)
    if not found:
        return None, end
    valid = 10 <= len(_digits(found.group())) <= 15
    return ("phone", at, found.end()) if valid else None, found.end()


def _account(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    """The match may read on into the words after the number, so each of its words may be the last."""
    found = ACCOUNT.match(text, end)
    if not found:
        return None, end
    start, words = found.start(1), found.group(1).split(" ")
    sizes = {sum(map(len, words[:n])): len(" ".join(words[:n])) for n in range(len(words), 0, -1)}
    usual = ACCOUNT_LENGTHS.get(words[0][:2].upper())
    for size in sorted(sizes, key=lambda n: (n != usual, -n)):
        if size >= SHORTEST_ACCOUNT and passes_iban(text[start : start + sizes[size]]):
            return ("account", start, start + sizes[size]), start + sizes[size]
    return None, end


def _login_url(text: str, at: int, end: int, done: int) -> tuple[Span | None, int]:
    scheme, login = SCHEME.search(text[max(done, at - 31) : at]), LOGIN.match(text, end)
    if not scheme or not login:
        return None, end
    return ("login_url", at - len(scheme.group()), login.end()), login.end()


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    """Every anchor with its length and the parsers that start from it."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, (1, (_ip, _card)))
    found.add_word("@", (1, (_email,)))
    found.add_word("+", (1, (_phone,)))
    found.add_word("://", (3, (_login_url,)))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.title(), cue.upper()):
            found.add_word(form, (len(form), (_account,)))
    found.make_automaton()
    return found


def find_personal_data(text: str | None) -> list[dict]:
    """Spans of ``KINDS`` in code points, by start; none in a NULL or empty text."""
    if not text:
        return []
    spans: list[Span] = []
    done: dict[Callable, int] = {}
    for last, (length, parsers) in anchors().iter(text):
        start = last + 1 - length
        for parse in parsers:
            if start >= done.get(parse, 0):
                span, done[parse] = parse(text, start, last + 1, done.get(parse, 0))
                if span:
                    spans.append(span)
    return ordered(spans, KINDS)


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    out, done = [], 0
    for span in find_personal_data(text):
        if span["start"] >= done:
            out += text[done : span["start"]], f"[{span['kind'].upper()}]"
        done = max(done, span["end"])
    return "".join(out) + text[done:] if out else text


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``personal_data``, the spans found in the whole text."""
    return with_text_column(docs, "personal_data", SPANS, lambda: find_personal_data, text)


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of each text replaced; same columns in the same order."""
    redacted = with_text_column(docs, "_redacted", "string", lambda: redact, text)
    return redacted.withColumn(text, redacted["_redacted"]).select(*docs.columns)
