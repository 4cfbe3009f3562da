"""Personal data in texts, found by anchors and expanded by local parsers.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, schemes
(`://`) and identifier cues such as `iban` or `token`. At each anchor a small parser expands
to the boundaries of the address or number and validates it. No parser looks at the same
characters again and again, so time is linear in the text, however long it is.

Kinds that follow fixed patterns, leftmost and non-overlapping per kind:

* `email`  local part, at-sign and a dotted domain
* `ip`     four dotted numbers of at most 255
* `card`   12 to 19 digits, single spaces or hyphens between them, with a valid Luhn sum
* `phone`  `+` and 9 to 15 digits with spaces, brackets, dots or hyphens

Kinds that need a cue:

* `login`    user data before the host of a web address (`https://user:word@host`)
* `iban`     an account number after `iban`, valid modulo 97
* `account`  6 or more digits after `account`, `acct`, `passport` or `ssn`
* `secret`   16 or more key characters after `token`, `secret`, `password` or `api_key` and `=` or `:`

Up to three linking words such as `number` or `is` may stand before an `iban` or `account`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
CUE_KINDS = ("login", "iban", "account", "secret")
KINDS = PATTERN_KINDS + CUE_KINDS
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]++(?::[^\s/@]*+)?+@[A-Za-z0-9.-]{1,250}")
AFTER_CUE = re.compile(r"""[\s:#="'.-]{1,6}(?:(?:numbers?|num|no|nr|is|was)[\s:#="'.-]{1,6}){0,3}""", re.IGNORECASE)
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,29}(?![0-9])")
SECRET_MARK = re.compile(r"""\s{0,3}[:=]\s{0,3}["']?""")
SECRET = re.compile(r"[A-Za-z0-9_/+=-]{16,}")
CUES = {"iban": "iban", "account": "account", "acct": "account", "passport": "account", "ssn": "account",
        "token": "secret", "secret": "secret", "password": "secret", "api_key": "secret"}


def luhn(digits: str) -> bool:
    """Whether the digits' Luhn sum is a multiple of ten."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid_iban(number: str) -> bool:
    """Whether an account number of 15 to 34 characters leaves 1 modulo 97."""
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; it reads text in lower case."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in {"@": "at", "+": "plus", "://": "scheme", **CUES}.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by start and then kind; ends are exclusive."""
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys((*KINDS, "run"), 0)

    def found(kind: str, start: int, end: int) -> None:
        spans.append((kind, start, end))
        done[kind] = end

    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only: positions stay
    for last, (kind, length) in automaton.iter(lowered):
        start, end = last - length + 1, last + 1
        if kind == "digit":
            if start < done["run"]:
                continue
            run = start + 1
            while run < len(text) and "0" <= text[run] <= "9":
                run += 1
            done["run"] = run
            if start >= done["ip"] and (m := IP.match(text, start)):
                done["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                    found("ip", *m.span())
            if start >= done["card"] and (m := CARD.match(text, start)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found("card", *m.span())
        elif kind == "at":
            left = start
            while left > done["email"] and text[left - 1] in LOCAL:
                left -= 1
            if left < start and (m := DOMAIN.match(text, end)):
                found("email", left, m.end())
        elif kind == "plus":
            if start >= done["phone"] and (m := PHONE.match(text, start)):
                done["phone"] = m.end()
                if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    found("phone", *m.span())
        elif kind == "scheme":
            if start >= done["login"] and start and text[start - 1].isalpha() and (m := LOGIN.match(text, end)):
                found("login", *m.span())
        elif not (start and text[start - 1].isalnum()) and start >= done[kind]:
            gap = (SECRET_MARK if kind == "secret" else AFTER_CUE).match(text, end)
            if gap and kind == "secret" and (m := SECRET.match(text, gap.end())):
                found("secret", *m.span())
            elif gap and kind == "account" and (m := ACCOUNT.match(text, gap.end())):
                found("account", *m.span())
            elif gap and kind == "iban" and (m := IBAN.match(text, gap.end())):
                for cut in range(m.end(), m.start() + 14, -1):  # the number may run into the next word
                    if text[cut - 1] != " " and valid_iban(text[m.start():cut].replace(" ", "")):
                        found("iban", m.start(), cut)
                        break
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _find_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = anchors()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for texts in batches:
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py() or "", automaton)] for t in texts]
        yield pa.array(rows, kind)


def personal_data(text: str) -> Column:
    """Spans of personal data in each text of a column, in code points; a null text has none."""
    return F.arrow_udf(_find_in_batches, SPANS)(text)


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans whose kind is among `kinds`."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
