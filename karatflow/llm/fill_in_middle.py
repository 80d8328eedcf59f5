"""Fill-in-the-middle training texts, made with piece tables.

A piece table is a list of descriptors, each a stretch of a buffer that never changes: a document's text or a
sentinel.  Cutting splits descriptors, an arrangement permutes the parts with a sentinel before each, and the
inverse permutation restores the document.  Texts are only copied when they are written; hashes stream the
descriptors.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from karatflow.llm.tokens import in_portions

SENTINELS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PREFIX, SUFFIX, MIDDLE = range(3)
# The order in which each form puts a document's parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
CHUNK = 1 << 20


@dataclass(frozen=True)
class PieceTable:
    """Stretches (buffer, start, end) of immutable buffers, in code points."""

    pieces: tuple[tuple[str, int, int], ...] = ()

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls(((text, 0, len(text)),) if text else ())

    def __add__(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def __len__(self) -> int:
        return sum(end - start for _, start, end in self.pieces)

    def cut(self, at: int) -> tuple[PieceTable, PieceTable]:
        """The parts before and after position ``at``; the piece there is split."""
        before, after = [], []
        for buffer, start, end in self.pieces:
            split = min(max(start, start + at), end)
            before += [(buffer, start, split)] if start < split else []
            after += [(buffer, split, end)] if split < end else []
            at -= end - start
        return PieceTable(tuple(before)), PieceTable(tuple(after))

    def chunks(self) -> Iterable[str]:
        for buffer, start, end in self.pieces:
            for at in range(start, end, CHUNK):
                yield buffer[at : min(at + CHUNK, end)]

    def text(self) -> str:
        return "".join(self.chunks())

    def sha256(self) -> str:
        digest = sha256()
        for chunk in self.chunks():
            digest.update(chunk.encode("utf-8"))
        return digest.hexdigest()


def arrange(parts: tuple[PieceTable, PieceTable, PieceTable], form: str) -> PieceTable:
    """The parts (prefix, suffix, middle) in the order of ``form``, each after its sentinel."""
    return sum((PieceTable.of(SENTINELS[p]) + parts[p] for p in FORMS[form]), PieceTable())


def restore(output: str, form: str) -> PieceTable:
    """The document that :func:`arrange` made ``output`` of, as stretches of it."""
    if form not in FORMS:
        return PieceTable.of(output)
    starts = [output.index(SENTINELS[p]) for p in FORMS[form]]
    parts = {p: ((output, start + len(SENTINELS[p]), end),) for p, start, end in zip(FORMS[form], starts, [*starts[1:], len(output)])}
    return PieceTable(parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX])


def draws(key: object, seed: int) -> tuple[int, ...]:
    """Four numbers under 2^32 that depend on the seed and the key alone."""
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def transform(text: str, key: object, seed: int, plain_percent: int, spm_percent: int) -> tuple[str, int | None, int | None, PieceTable]:
    """Form, lengths of prefix and middle, and the arranged document."""
    h1, h2, h3, h4 = draws(key, seed)
    whole = PieceTable.of(text)
    if not text or h3 % 100 >= 100 - plain_percent or any(s in text for s in SENTINELS):
        return "plain", None, None, whole
    first, second = sorted(h % (len(text) + 1) for h in (h1, h2))
    head, suffix = whole.cut(second)
    prefix, middle = head.cut(first)
    form = "spm" if h4 % 100 < spm_percent else "psm"
    return form, first, second - first, arrange((prefix, suffix, middle), form)


def with_columns(docs: DataFrame, text: str, added: dict[str, T.DataType], make) -> DataFrame:
    """Add columns that ``make(texts, rows)`` gives as lists; columns of the same names are replaced."""
    docs = docs.drop(*added)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, t) for n, t in added.items())])
    arrow = {"string": pa.string(), "bigint": pa.int64()}
    types = [arrow[t.simpleString()] for t in added.values()]

    def apply(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for start, own in in_portions(texts):
                rows = batch.slice(start, len(own))
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(c, t) for c, t in zip(make(own, rows), types))], names=schema.names)

    return docs.mapInArrow(apply, schema)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """Add ``output``, each document with its middle moved to the end, and how it was made.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain (unchanged).  Cuts and forms are
    drawn from ``seed`` and the key, so equal keys are cut alike in every run; a null key counts as an empty one.
    ``plain_percent`` of the documents stay plain, and so do empty ones and those that hold a sentinel;
    ``spm_percent`` of the others are spm.  ``n``, ``prefix_chars`` and ``middle_chars`` count code points (the
    latter two are null for plain ones), and ``output_sha256`` is the hash of the output.  A null text counts as
    empty.  Texts of any length are taken whole, repeated rows give repeated results, and an empty table stays
    empty.  Columns that already have an added name are replaced.
    """
    string, long = T.StringType(), T.LongType()
    added = {"n": long, "form": string, "prefix_chars": long, "middle_chars": long, "output": string, "output_sha256": string}

    def make(texts, rows):
        found = [transform(t, k, seed, plain_percent, spm_percent) for t, k in zip(texts, rows.column(key).to_pylist())]
        forms, prefixes, middles, tables = zip(*found)
        return [len(t) for t in texts], forms, prefixes, middles, [t.text() for t in tables], [t.sha256() for t in tables]

    return with_columns(docs, text, added, make)


def restore_documents(docs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add ``restored``, the documents that :func:`fill_in_middle` made the outputs of, and ``restored_sha256``."""

    def make(outputs, rows):
        tables = [restore(o, f) for o, f in zip(outputs, rows.column(form).to_pylist())]
        return [t.text() for t in tables], [t.sha256() for t in tables]

    return with_columns(docs, output, {"restored": T.StringType(), "restored_sha256": T.StringType()}, make)


def middle_digests(docs: DataFrame) -> DataFrame:
    """How every document is cut and arranged, with hashes of the outcome and of the text restored from it."""
    made = restore_documents(fill_in_middle(docs.select("doc_id", "text")).drop("text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
