"""Personal data in texts by patterns and a semi-Markov conditional random field.

E-mail and IP addresses, card and phone numbers in their usual form are found by pattern.
Other spellings ("ana [at] mail [dot] org", "(213) 555-0187", "10 . 0 . 0 . 7") are found by
the model: text around digits and address words is cut into tokens, every run of up to
``LONGEST`` tokens and every whole address of any length is a candidate segment, and features of the whole span (number of digits,
check digit, separators, the word before it) score it for each type. One dynamic program
chooses boundaries and types together. Spans found by pattern always stay; the model's are
added where they touch none.

The model learns from made-up sentences that ``examples`` writes from a few forms for each type and
from numbers that are none: dates, versions, prices, long serial numbers.

Defined results: a null text is empty and has no spans. Offsets count code points, ends are
exclusive. Repeated rows get equal results; other columns are ignored.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
LONGEST = 14
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # tries each run of digits once
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9]|@|[(\[](?:at|dot|arroba|punto|punkt|point)[)\]]", re.I)
_TOKEN = re.compile(r"[(\[]\s*(?:at|dot|arroba|punto|punkt|point)\s*[)\]]|[0-9]+|[^\W\d_]+|[^\w\s]|_", re.I)
_REACH = 24
_AT = re.compile(r"\s*(?:@|[(\[]\s*(?:at|arroba)\s*[)\]])\s*", re.I)
_DOT = re.compile(r"\s*(?:\.|[(\[]\s*(?:dot|punto|punkt|point)\s*[)\]])\s*", re.I)
_PART = r"(?:\.|\s*[(\[]\s*(?:dot|punto|punkt|point)\s*[)\]]\s*)[\w-]+"
_MORE = re.compile(_PART, re.I)
_PARTS = re.compile(rf"[\w-]+(?:{_PART})+", re.I)
_ADDRESS = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")
_CUES = {"phone": "tel telefon telephone phone call mobile fax tél", "card": "card visa credit karte carte tarjeta", "ip": "ip host server address", "email": "mail email contact write"}
_CUE_OF = {word: kind for kind, words in _CUES.items() for word in words.split()}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_ip(parts: list[str]) -> bool:
    return len(parts) == 4 and all(part.isascii() and part.isdigit() and len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def by_pattern(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the data in its usual form, each kind from left to right."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last, "email"))
        at = text.find("@", max(at + 1, last if domain else 0))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if _is_ip(m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _span_features(text: str, start: int, end: int) -> list[str]:
    """Features of a candidate segment as a whole; none if it can't be personal data."""
    span = text[start:end]
    digits = "".join(re.findall("[0-9]+", span))
    plain = _DOT.sub(".", _AT.sub("@", span))
    if _ADDRESS.fullmatch(plain):
        names = ["address", "address plain" if plain == span else "address spelt out"]
    elif len(digits) < 4 or any(c.isalpha() for c in span) or "\n" in span:
        return []
    else:
        rest = re.sub("[0-9]", "", span)
        groups = re.findall("[0-9]+", span)
        names = [f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}"]
        names += ["luhn"] * (12 <= len(digits) <= 19 and luhn(digits)) + ["octets"] * _is_ip(re.split(r"\s*\.\s*", _DOT.sub(".", span)))
        names += ["plus"] * (span[0] == "+" or span.startswith("00")) + ["brackets"] * bool(re.match(r"\+?[0-9 ]*\([0-9]+\)", span))
        names += ["fours"] * (len(groups) > 2 and {len(g) for g in groups[:-1]} == {4}) + ["odd marks"] * bool(set(rest) - set(" ().+-/"))
        names += ["ends in a mark"] * (not span[-1].isdigit()) + ["starts with a mark"] * (span[0] not in "+(0123456789")
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 20) : start])
    names += [f"cue {_CUE_OF[before[-1].lower()]}"] if before and before[-1].lower() in _CUE_OF else []
    joined = names[0] == "address" and (text[start - 1 : start] == "_" or _MORE.match(text, end))
    joined = joined or (start and (text[start - 1].isalnum() or text[start - 1] in "+-/.,@")) or (end < len(text) and (text[end].isalnum() or text[end : end + 2].strip(" \n")[:1] in ("-", "/", "@")))
    return [*names, "any", "part of more"] if joined else [*names, "any"]


def _segments(text: str, low: int, high: int):
    """Tokens between two offsets, and the candidates: first token, end token, features."""
    tokens = [m.span() for m in _TOKEN.finditer(text, low, high)]
    useful = [bool(_TRIGGER.match(text[a:b])) or text[a:b] in "([+" or text[b : b + 6].lstrip()[:1] in ("@", "(", "[", ".", "-", "_", "+") for a, b in tokens]
    out = []
    for i, (start, _) in enumerate(tokens):
        for j in range(i + 1, min(len(tokens), i + LONGEST) + 1) if useful[i] else ():
            if names := _span_features(text, start, tokens[j - 1][1]):
                out.append((i, j, names))
    firsts, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: j for j, (_, b) in enumerate(tokens, 1)}
    for start, end in _whole_addresses(text, low, high):
        i, j = firsts.get(start), ends.get(end)
        if i is not None and j is not None and (j - i > LONGEST or not useful[i]) and (names := _span_features(text, start, end)):
            out.append((i, j, names))
    return tokens, out


def _whole_addresses(text: str, low: int, high: int):
    """Start and end of each address between two offsets, however many parts it has."""
    last = low
    for at in _AT.finditer(text, low, high):
        start = at.start()
        while start > last and _in_name(text[start - 1]):
            start -= 1
        last = at.end()
        if start < at.start() and (domain := _PARTS.match(text, last, high)):
            yield start, domain.end()


def _in_name(char: str) -> bool:
    return char.isalnum() or char in "._+-"


def examples(count: int = 240, seed: int = 3) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Made-up sentences with the places of the personal data in them."""
    draw = np.random.default_rng(seed)
    number = lambda n: "".join(map(str, draw.integers(0, 10, n)))

    def card():
        stem = "4" + number(14)
        full = next(stem + str(d) for d in range(10) if luhn(stem + str(d)))
        return str(draw.choice([" ", "-", "/", ""])).join(full[i : i + 4] for i in range(0, 16, 4))

    at, dot = lambda: str(draw.choice(["@", " (at) ", " [at] ", "[at]"])), lambda: str(draw.choice([".", " (dot) ", " [dot] ", "[dot]"]))
    forms = [
        ("email", lambda: f"ana{number(2)}{at()}mail{dot()}example{dot()}org"),
        ("email", lambda: f"jo.lee{at()}site{dot()}net"),
        ("email", lambda: f"maria.lopez{at()}mail{dot()}example{dot()}org"),
        ("email", lambda: f"jo.lee{at()}site{dot()}co{dot()}uk"),
        ("ip", lambda: str(draw.choice([".", " . ", "[.]"][:2])).join(str(x) for x in draw.integers(1, 256, 4))),
        ("card", card),
        ("phone", lambda: f"({number(3)}) {number(3)}-{number(4)}"),
        ("phone", lambda: f"+{number(2)} {number(3)} {number(3)} {number(3)}"),
        ("phone", lambda: f"+1 ({number(3)}) 555-{number(4)}"),
        ("", lambda: f"20{number(2)}-0{draw.integers(1, 10)}-1{draw.integers(0, 10)}"),
        ("", lambda: f"version {number(1)}.{number(1)}.{number(2)}"),
        ("", lambda: f"{number(3)},{number(3)}.{number(2)}"),
        ("", lambda: number(int(draw.integers(4, 12)))),
        ("", lambda: f"{number(4)} {number(4)}"),
        ("", lambda: f"{number(6)}-{number(8)}-{number(6)}"),
        ("", lambda: f"sec {number(1)}.{number(1)}.{number(1)} {number(4)}"),
    ]
    words, out = "the of and call card host mail note page on item from see list".split(), []
    for turn in range(count):
        kind, write = forms[turn % len(forms)]
        before, span, after = (" ".join(draw.choice(words, 3)) + " ", write(), " " + " ".join(draw.choice(words, 2)))
        out.append((before + span + after, [(len(before), len(before) + len(span), kind)] if kind else []))
    return out


@lru_cache(maxsize=1)
def train(rounds: int = 40) -> dict[str, np.ndarray]:
    """The features' weights for each kind, by the likelihood of whole segmentations."""
    data, numbers = [], {}
    for text, spans in examples():
        tokens, candidates = _segments(text, 0, len(text))
        rows = [(i, j, [numbers.setdefault(name, len(numbers)) for name in names]) for i, j, names in candidates]
        data.append((len(tokens), rows, {(tokens[i][0], tokens[j - 1][1]): n for n, (i, j, _) in enumerate(rows)}, spans))
    weights = np.zeros((len(numbers), len(KINDS)))
    past = np.full(weights.shape, 1e-6)
    for _ in range(rounds):
        slope = 0.002 * weights
        for count, rows, places, spans in data:
            if not rows:
                continue
            scores = np.array([weights[names].sum(axis=0) for _, _, names in rows])
            total = np.exp(scores).sum(axis=1)
            ahead, behind = np.ones(count + 1), np.ones(count + 1)
            ahead[1:] = behind[:-1] = 0
            for t in range(1, count + 1):
                ahead[t] = ahead[t - 1] + sum(ahead[i] * total[n] for n, (i, j, _) in enumerate(rows) if j == t)
            for t in reversed(range(count)):
                behind[t] = behind[t + 1] + sum(behind[j] * total[n] for n, (i, j, _) in enumerate(rows) if i == t)
            chance = np.array([ahead[i] * behind[j] for i, j, _ in rows])[:, None] * np.exp(scores) / ahead[-1]
            for start, end, kind in spans:
                if (start, end) in places:
                    chance[places[start, end], KINDS.index(kind)] -= 1
            for (_, _, names), part in zip(rows, chance):
                slope[names] += part / len(data)
        past += slope**2
        weights -= 0.5 * slope / np.sqrt(past)
    return {name: weights[n] for name, n in numbers.items()}


def by_model(text: str, weights: dict[str, np.ndarray]) -> list[tuple[int, int, str]]:
    """The best segmentation of the stretches around digits and address words."""
    found, zero, stretches = [], np.zeros(len(KINDS)), []
    for match in _TRIGGER.finditer(text):
        low, high = max(0, match.start() - _REACH), match.end() + _REACH
        if stretches and low <= stretches[-1][1]:
            stretches[-1][1] = high
        else:
            stretches.append([low, high])
    whole: list[list[int]] = []
    for low, high in stretches:
        last = whole[-1][1] if whole else 0
        high = max(high, last)
        while low > last and _in_name(text[low - 1]):
            low -= 1
        while high < len(text) and _in_name(text[high]):
            high += 1
        if whole and low <= last:
            whole[-1][1] = high
        else:
            whole.append([low, high])
    for low, high in whole:
        tokens, candidates = _segments(text, low, high)
        ending: dict[int, list] = {}
        for i, j, names in candidates:
            scores = sum((weights.get(name, zero) for name in names), zero)
            ending.setdefault(j, []).append((float(scores.max()), i, int(scores.argmax())))
        best, via = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
        for t in range(1, len(tokens) + 1):
            best[t] = best[t - 1]
            for score, i, kind in ending.get(t, ()):
                if best[i] + score > best[t]:
                    best[t], via[t] = best[i] + score, (i, kind)
        t = len(tokens)
        while t:
            if via[t]:
                found.append((tokens[via[t][0]][0], tokens[t - 1][1], KINDS[via[t][1]]))
            t = via[t][0] if via[t] else t - 1
    return sorted(found)


def find(text: str | None, weights: dict[str, np.ndarray]) -> tuple[list, list]:
    """The spans found by pattern, and all spans, in order."""
    text = text or ""
    if not _TRIGGER.search(text):
        return [], []
    base = by_pattern(text)
    covered = np.zeros(len(text) + 1, dtype=bool)
    for start, end, _ in base:
        covered[start:end] = True
    added = [span for span in by_model(text, weights) if not covered[span[0] : span[1]].any()]
    return base, sorted(base + added, key=lambda span: (span[0], KINDS.index(span[2])))


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, the numbers of spans found by pattern, these as ``base`` and all as ``spans``,
    each ``kind:start:end``, comma-joined."""
    weights = train()

    def rows(batches):
        for batch in batches:
            found = [find(text.as_py(), weights) for text in batch.column(1)]
            counts = [pa.array([sum(span[2] == kind for span in base) for base, _ in found], pa.int64()) for kind in KINDS]
            texts = [pa.array([_written(x[i]) for x in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *texts], ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id long, {columns}, base string, spans string")


def mask(text: str | None, weights: dict[str, np.ndarray]) -> str | None:
    """The text with each span replaced by its kind, as in ``[email]``."""
    parts, at = [], 0
    for start, end, kind in find(text, weights)[1]:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text
