"""Secrets in texts, also where they are wrapped in other encodings.

Each text starts a worklist of layers. A layer is searched for secrets, then for
parts in percent, Unicode or base64 encoding, compressed ones among the latter;
what these decode to are new layers, until nothing is left to decode. Every
layer knows which places of the text its characters come from, so a secret found
in any of them is reported where it stands in the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import textarrays

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 12

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
                    r"|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};)")
# Lines as mail and key files break them, or one word.
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}")
CONTROLS = re.compile(r"[\x00-\x08\x0e-\x1f\x7f�]")

DECODED_BYTES = 1 << 26  # what one text may decode to in all, beside 16 times its own length


@dataclass
class Layer:
    """A decoded text. Character ``i`` comes from ``begin[i]`` to ``end[i]`` of the original one."""

    text: str
    begin: np.ndarray
    end: np.ndarray
    path: tuple[str, ...] = ()
    above: frozenset[int] = field(default_factory=frozenset)  # the layers that it was decoded from, by hash

    def place(self, start: int, stop: int) -> tuple[int, int]:
        if len(self.begin) == 1:  # all of it comes from one place
            return int(self.begin[0]), int(self.end[0])
        return int(self.begin[start]), int(self.end[stop - 1])


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand openly in a text."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= MIN_ASSIGNED:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _unescape(code: str) -> str:
    if code[0] == "&":
        number = int(code[3:-1], 16) if code[2] in "xX" else int(code[2:-1])
    elif len(code) == 12:  # a pair of halves
        number = 0x10000 + ((int(code[2:6], 16) & 0x3FF) << 10) + (int(code[8:], 16) & 0x3FF)
    else:
        number = int(code[2:], 16)
    return chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else code


def _replace(layer: Layer, name: str, pattern: re.Pattern, decode: Callable[[str], list[tuple[str, int]] | None]) -> Layer | None:
    """The layer with each match spelled out; ``decode`` gives its characters and how many each takes up there."""
    pieces, sources, widths, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        if found := decode(m[0]):
            pieces += [layer.text[at:m.start()], "".join(c for c, _ in found)]
            width = np.array([n for _, n in found])
            sources += [np.arange(at, m.start()), m.start() + np.cumsum(width) - width]
            widths += [np.ones(m.start() - at, np.int64), width]
            at = m.end()
    if not pieces:
        return None
    rest = len(layer.text) - at
    source, width = np.concatenate([*sources, np.arange(at, at + rest)]), np.concatenate([*widths, np.ones(rest, np.int64)])
    one_place = len(layer.begin) == 1
    return Layer("".join([*pieces, layer.text[at:]]), layer.begin if one_place else layer.begin[source],
                 layer.end if one_place else layer.end[source + width - 1], (*layer.path, name), layer.above)


def _percent(code: str) -> list[tuple[str, int]] | None:
    try:
        return [(c, 3 * len(c.encode())) for c in bytes.fromhex(code.replace("%", "")).decode()]
    except UnicodeDecodeError:
        return None


def _escaped(code: str) -> list[tuple[str, int]] | None:
    c = _unescape(code)
    return None if c == code else [(c, len(code))]


def _from_base64(word: str) -> Iterator[bytes]:
    """What a word decodes to; if it's a path, also what its parts do."""
    word = re.sub(r"[\r\n=]", "", word)
    for part in dict.fromkeys([word, *re.split(r"[/_-]", word)]):
        if len(part) >= 16 and len(part) % 4 != 1:
            try:
                yield base64.b64decode(part.translate({45: 43, 95: 47}) + "=" * (-len(part) % 4))
            except binascii.Error:
                continue


def _unpacker(data: bytes) -> tuple[str, Callable] | None:
    if data[:2] == b"\x1f\x8b":
        return "gzip", zlib.decompressobj(31)
    if data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
        return "zlib", zlib.decompressobj()
    if data[:3] == b"BZh":
        return "bzip2", bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return "xz", lzma.LZMADecompressor()
    return None


def _read(data: bytes) -> str | None:
    """The bytes as text, if they are one."""
    wide = len(data) > 3 and not len(data) % 2 and data[1::2].count(0) * 4 > len(data)
    try:
        text = data.decode("utf-16-le" if wide else "utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return None
    return None if CONTROLS.search(text) else text


class Budget:
    """Bytes that one text may still decode to, and the parts left closed for want of them."""

    def __init__(self, left: int):
        self.left, self.closed = left, 0

    def take(self, size: int) -> bool:
        if size > self.left:
            self.closed += 1
            return False
        self.left -= size
        return True


def _open(data: bytes, path: tuple[str, ...], above: frozenset[int], budget: Budget) -> tuple[str, tuple[str, ...], frozenset[int]] | None:
    """Unpack bytes as often as they are compressed; the text inside, how it was reached and what from."""
    while unpacker := _unpacker(data):
        name, unpack = unpacker
        try:
            inner = unpack.decompress(data, budget.left + 1)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        if hash(inner) in above or not budget.take(len(inner)):
            return None
        data, path, above = inner, (*path, name), above | {hash(inner)}
    text = _read(data)
    return None if text is None else (text, path, above)


def layers(text: str, budget: Budget) -> Iterator[Layer]:
    """The text and everything that it decodes to, each layer after the one that it stands in."""
    places = np.arange(len(text) + 1)
    work = [Layer(text, places[:-1], places[1:])] if len(text) != 1 else []
    while work:
        layer = work.pop()
        yield layer
        above = layer.above | {hash(layer.text)}
        found = [_replace(layer, "percent", PERCENT, _percent) if "%" in layer.text else None,
                 _replace(layer, "unicode", ESCAPE, _escaped) if "\\" in layer.text or "&#" in layer.text else None]
        inside = [("percent", m, [bytes.fromhex(m[0].replace("%", ""))]) for m in PERCENT.finditer(layer.text)
                  if len(m[0]) > 24 and _percent(m[0]) is None]
        inside += [("base64", m, _from_base64(m[0])) for m in BASE64.finditer(layer.text)]
        for name, m, decoded in inside:
            for data in decoded:
                if opened := _open(data, (*layer.path, name), above, budget):
                    begin, end = layer.place(*m.span())
                    found.append(Layer(opened[0], np.array([begin]), np.array([end]), opened[1], opened[2]))
        for new in found:
            if new and hash(new.text) not in above and budget.take(len(new.text)):
                new.above |= above
                work.append(new)


def spans(text: str, decoded_bytes: int = DECODED_BYTES) -> tuple[list[tuple[str, int, int, str]], int]:
    """Kind, start, end and encodings of all secrets in a text, in order; and the number of parts left closed.

    Of those found by decoding, one inside another of its kind tells nothing new and is left out.
    """
    budget, found = Budget(decoded_bytes + 16 * len(text)), {}
    for layer in layers(text, budget):
        for kind, start, stop in matches(layer.text):
            found.setdefault((kind, *layer.place(start, stop)), ">".join(layer.path))
    kept, reach = [], dict.fromkeys(KINDS, 0)
    for kind, start, stop in sorted(found, key=lambda f: (f[1], -f[2])):
        if stop > reach[kind] or not found[kind, start, stop]:
            kept.append((kind, start, stop, found[kind, start, stop]))
            reach[kind] = max(reach[kind], stop)
    return sorted(kept, key=lambda f: (f[1], KINDS.index(f[0]), f[2])), budget.closed


def mask(text: str, found: list[tuple[str, int, int, str]]) -> str:
    """The text with each secret replaced by its kind in brackets; overlapping ones by that of the first."""
    pieces, at = [], 0
    for kind, start, stop, _ in found:
        if start >= at:
            pieces += [text[at:start], f"[{kind}]"]
        at = max(at, stop)
    return "".join([*pieces, text[at:]])


def scan(docs: DataFrame, text: str = "text", keep: list[str] | None = None, masked: bool = False,
         decoded_bytes: int = DECODED_BYTES) -> DataFrame:
    """Struct columns ``row`` and ``found``, a row for each row of ``docs``.

    ``found`` has ``spans``: kind (assign, access or hex), start, end (exclusive,
    in code points) and encodings of each secret, outermost first, joined by ``>``;
    those that stand openly have none. ``closed`` counts the parts that weren't
    decoded because the text would come to more than ``decoded_bytes``, as a
    decompression bomb does. With ``masked``, ``text`` has the kinds in place of
    the secrets. A null text counts as an empty one; repeated rows fare alike.
    """
    kind = "spans array<struct<kind:string, start:long, end:long, encodings:string>>, closed long"

    def make():
        def run(column: pa.Array) -> dict:
            out = {"spans": [], "closed": [], "text": []}
            for value in column:
                value = value.as_py() or ""
                found, closed = spans(value, decoded_bytes)
                out["spans"].append([dict(zip(("kind", "start", "end", "encodings"), f)) for f in found])
                out["closed"].append(closed)
                out["text"].append(mask(value, found) if masked else None)
            out["spans"] = pa.array(out["spans"], pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encodings", pa.string())])))
            return out

        return run

    return textarrays.with_found(docs, text, make, kind + ", text string" * masked, keep)
