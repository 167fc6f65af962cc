"""Secrets in texts, also where they are wrapped in URL, Unicode, base64 or compressed encodings.

Each text starts a worklist. Every layer taken from it is scanned, and the
encoded tokens inside it are unwrapped into further layers, until nothing new
appears at any place. A layer keeps, for each run of its characters, the span
of the layer around it that it came from, so that finds in any layer point into
the document.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read, span_summary
from rollbook.llm.shingles import slices

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)

# What was escaped eight times or more is undone at once: "%252525..." would else make a layer for each "25".
DEEP = r"%(?:25){8,}|\\(?:u005[Cc]){8,}|\\(?:x5[Cc]){8,}"
ESCAPED = re.compile(DEEP + r"|(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=[\x20\t]*(?:\r?\n|\Z))")
BREAKS = dict.fromkeys(map(ord, "\r\n\t"))
CHUNK_BYTES = 1_000_000
LAYER_CHARS = 64_000_000  # a longer compressed layer is scanned in parts that overlap
OVERLAP = 16_000_000
TOTAL_BYTES = 2_000_000_000  # data made to grow without end is given up here, or when compressed more often than DEPTH
DEPTH = 50


class Layer(NamedTuple):
    text: str
    outer: Layer | None  # the layer that this one was unwrapped from
    runs: list[tuple[int, int, int, bool]]  # where each run starts here, its start and end outside, and whether it reads the same there

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Start and end in the document of a span that isn't empty."""
        layer = self
        while layer.outer:
            a, b = (layer.runs[bisect_right(layer.runs, i, key=itemgetter(0)) - 1] for i in (start, end - 1))
            start, end = a[1] + (start - a[0]) * a[3], b[1] + end - b[0] if b[3] else b[2]
            layer = layer.outer
        return start, end


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    if NAMES.search(text):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def unescaped(run: str) -> str:
    if re.fullmatch(DEEP, run):
        return run[0]
    if run[0] == "%":
        return unquote_to_bytes(run).decode("utf-8", "replace")
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of compressed ``chunks``, all streams that follow each other; it ends where the data is damaged."""
    unzip = zlib.decompressobj(47)
    for data in chunks:
        while data:
            try:
                plain = unzip.decompress(data, CHUNK_BYTES)
            except zlib.error:
                return
            if plain:
                yield plain
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(47)
    if plain := unzip.flush():
        yield plain


def content(chunks: Iterator[bytes], depth: int = 0) -> Iterator[bytes]:
    """``chunks``, decompressed as often as they are compressed; an OverflowError if that doesn't end."""
    head = next(chunks, b"")
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78":
        if depth == DEPTH:
            raise OverflowError
        try:
            zlib.decompressobj(47).decompress(head, CHUNK_BYTES)
        except zlib.error:
            pass  # text can start with an x too
        else:
            yield from content(inflated(chain([head], chunks)), depth + 1)
            return
    yield head
    yield from chunks


def wrapped(text: str, first: re.Match) -> list[tuple[int, int]]:
    """Start and end of each line of the base64 block that begins with the token ``first``: full lines, then a last one."""
    lines, width = [first.span()], len(first[0])
    while text[lines[-1][1] - 1] != "=" and (m := NEXT_LINE.match(text, lines[-1][1])):
        size = len(m[1])
        if size > width and len(lines) > 1:
            break  # only the first line can be shorter than the next, where other text stands before it
        lines.append(m.span(1))
        if size < width:
            break
        width = size
    return lines


def encoding(data: bytes) -> str:
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16"
    return "utf-16-le" if data[1:2] == b"\0" else "utf-16-be" if data[:1] == b"\0" else "utf-8"


def unpacked(token: str, unread: Callable[[], None], strict: bool = False) -> Iterator[str]:
    """Text behind a base64 token, decompressed where it is compressed: none, one, or overlapping parts of a large one.

    Bytes that aren't text become replacement characters, so that secrets
    beside them are found; with ``strict`` only printable text counts.
    """
    token = token.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(token + "=" * (-len(token) % 4))
    except binascii.Error:
        return
    text, total, decoder = "", 0, None
    try:
        for chunk in content(iter([data])):
            decoder = decoder or getincrementaldecoder(encoding(chunk))("strict" if strict else "replace")
            plain = decoder.decode(chunk)
            if strict and not plain.translate(BREAKS).isprintable():
                return
            text, total = text + plain, total + len(chunk)
            if len(text) > LAYER_CHARS:
                yield text
                text = text[-OVERLAP:]
            if total > TOTAL_BYTES:
                raise OverflowError
        if strict and decoder.getstate()[0]:
            return  # it ends inside a character
        if total > LAYER_CHARS:
            unread()
    except UnicodeDecodeError:
        return
    except OverflowError:
        unread()
    yield text


def without_escapes(layer: Layer) -> Layer | None:
    """The whole layer with its escapes undone once, so that names and values around them stay together."""
    text, pieces, runs, at, size = layer.text, [], [], 0, 0
    for m in ESCAPED.finditer(text):
        for piece, start, end, same in ((text[at : m.start()], at, m.start(), True), (unescaped(m[0]), *m.span(), False)):
            if piece:
                pieces.append(piece)
                runs.append((size, start, end, same))
                size += len(piece)
        at = m.end()
    return Layer("".join(pieces) + text[at:], layer, [*runs, (size, at, len(text), True)]) if at else None


def joined(layer: Layer, lines: list[tuple[int, int]], unread: Callable[[], None]) -> Iterator[Layer]:
    """The layers behind a base64 block; its first or last line can be a word that only stands next to it."""
    for block in (lines, lines[:-1], lines[1:], lines[1:-1]):
        token, found = "".join(layer.text[a:b] for a, b in block), False
        for text in filter(None, unpacked(token, unread, strict=True)):
            found, runs = True, [(0, block[0][0], block[-1][1], False)]
            plain = text.encode()
            if base64.b64encode(plain).rstrip(b"=") == token.rstrip("=").encode() and all((b - a) % 4 == 0 for a, b in block[:-1]):
                runs, size, at, decoder = [], 0, 0, getincrementaldecoder("utf-8")()
                for a, b in block:  # a find lies in the lines that hold it
                    runs.append((size, a, b, False))
                    size, at = size + len(decoder.decode(plain[at : at + (b - a) // 4 * 3])), at + (b - a) // 4 * 3
            # Tokens listed one below the other can each hold a whole secret, which then covers its line.
            kinds = {kind for kind, *_ in scan(text)}
            if not kinds or any(kinds - {kind for t in unpacked(layer.text[a:b], unread, strict=True) for kind, *_ in scan(t)} for a, b in block):
                yield Layer(text, layer, runs)
        if found:
            return


def inner(layer: Layer, unread: Callable[[], None]) -> Iterator[Layer]:
    """The layers directly inside ``layer``."""
    if ("%" in layer.text or "\\" in layer.text) and (plain := without_escapes(layer)):
        yield plain
    done = 0
    for m in BASE64.finditer(layer.text):
        if m.start() >= done and len(lines := wrapped(layer.text, m)) > 1:
            yield from joined(layer, lines, unread)
            done = lines[-1][0]
        for text in filter(None, unpacked(m[0], unread)):
            yield Layer(text, layer, [(0, *m.span(), False)])


def secrets(text: str) -> tuple[list, list, int]:
    """Spans found in the text itself, all spans, and the number of layers too large to read at once."""
    base, every, seen, missed = list(scan(text)), set(), set(), []
    unread = lambda: missed.append(1)
    work = [inner(Layer(text, None, []), unread)]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        place = (xxhash.xxh3_128_digest(layer.text), *layer.place(0, len(layer.text)))  # the same text elsewhere has spans of its own
        if place not in seen:
            seen.add(place)
            every |= {(kind, *layer.place(a, b)) for kind, a, b in scan(layer.text)}
            work.append(inner(layer, unread))
    return base, base + sorted(every - set(base)), len(missed)


SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
    for batch in batches:
        for part in slices(batch, "text"):
            found = [secrets(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([named(b) for b, _, _ in found], SPAN), pa.array([named(a) for _, a, _ in found], SPAN),
                 pa.array([n for _, _, n in found], pa.int32())], ["doc_id", "base_spans", "spans", "unread_layers"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base_spans, spans, unread_layers) for every document.

    ``base_spans`` lie open in the text; ``spans`` adds those in encoded
    layers, which cover the encoded characters. ``unread_layers`` counts
    compressed layers over 64 million bytes, of which something can stay
    unread: they are scanned in overlapping parts, up to 2 billion bytes. Null and empty texts have no spans, repeated
    rows get a result each, and an empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    span = "array<struct<kind:string,start:int,end:int>>"
    return texts.mapInArrow(scanned, f"doc_id long, base_spans {span}, spans {span}, unread_layers int")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts, a digest of those in the open, all spans, and the number of layers not surely read."""
    return span_summary(secret_spans(read(spark, tables_dir, "documents")), KINDS, KINDS, "unread_layers")
