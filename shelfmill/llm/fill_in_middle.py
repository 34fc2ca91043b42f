"""Fill-in-the-middle (FIM) transform for training causal models to infill (Bavarian et al., 2022).

Each text is split at two line, word or character boundaries, and the middle is moved to the end.
Texts are never tokenized into those units. Instead, each batch is indexed by one wavelet matrix
over its character classes, using two bits per byte. Rank queries count each text's boundaries, a
binary search on ranks finds both split points, and further rank queries convert byte offsets to
code points. Python returns only these three numbers; sampling and reordering run in Spark SQL.
"""

from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.sql import literal
from shelfmill.llm.corpus import VALID_TEXT
from shelfmill.llm.texts import slice_rows
from shelfmill.llm.wavelet_matrix import WaveletMatrix
from shelfmill.operators.relational import extend, project

# A character's class is stored on its last byte. A unit ends after a byte of its class or higher.
_CONTINUATION_BYTE = 0
UNITS = {"character": 1, "word": 2, "line": 3}
_CLASS_BITS = 2

# Segment order for each FIM form. Text in the "plain" form is left unchanged.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_BATCH_BYTES = 2**23
_SPLIT_COLUMNS = ("n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Segment start tokens. They must not contain or overlap each other, so FIM is reversible."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, token), (j, other) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                other.startswith(token[start:]) for start in range(1, len(token))
            )
            if overlaps or (i != j and token in other):
                raise ValueError(
                    f"The sentinels {token!r} and {other!r} cannot be told apart"
                )


SENTINELS = Sentinels()


def apply_fim(
    docs: DataFrame,
    unit: str = "line",
    *,
    seed: int = 0,
    percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = SENTINELS,
) -> DataFrame:
    """Apply the FIM transform to each row, without a shuffle.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    A line ends after a line feed, a word after any ASCII whitespace, and both at the end of the
    text. The two split points are sampled uniformly from the boundaries, so any segment may be
    empty. About ``percent`` percent of documents are transformed, and ``spm_percent`` percent of
    those put the suffix first. Sampling uses the SHA-256 of ``<seed>:<doc_id>``, so it is
    deterministic across reruns and task retries.

    All other documents, including those that are empty or contain a sentinel, are plain: the text
    is unchanged and both lengths are null. Null text is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Rows are processed independently; duplicate ids get the same random
    values, and a null id is hashed as an empty string.
    """
    if unit not in UNITS:
        raise ValueError(f"A unit is one of {list(UNITS)}")
    digest = f"sha2(concat('{seed}:', coalesce(string(doc_id), '')), 256)"
    hashes = {
        f"h{i + 1}": f"bigint(conv(substr(digest, {8 * i + 1}, 8), 16, 10))"
        for i in range(4)
    }
    hashed = extend(project(docs, "doc_id", text=VALID_TEXT, digest=digest), **hashes)
    # Wrap the UDF in a generator so the optimizer does not duplicate it in downstream filters.
    with_splits = hashed.select(
        "*", F.inline(F.array(_cuts(UNITS[unit], "text", "h1", "h2")))
    )

    has_sentinel = " OR ".join(
        f"contains(text, {literal(token)})" for token in astuple(sentinels)
    )
    form = f"""CASE WHEN text = '' OR h3 % 100 >= {percent} OR {has_sentinel} THEN 'plain'
        WHEN h4 % 100 < {spm_percent} THEN 'spm' ELSE 'psm' END"""
    segments = {
        "prefix": "substr(text, 1, int(prefix_chars))",
        "middle": "substr(text, int(prefix_chars) + 1, int(middle_chars))",
        "suffix": "substr(text, int(prefix_chars + middle_chars) + 1)",
    }
    tagged = {
        name: f"{literal(getattr(sentinels, name))}, {segments[name]}"
        for name in segments
    }
    return project(
        extend(with_splits, form=form),
        *("doc_id", "n_units", "form"),
        prefix_chars="if(form = 'plain', NULL, prefix_chars)",
        middle_chars="if(form = 'plain', NULL, middle_chars)",
        text=_case_by_form(
            {form: [tagged[name] for name in order] for form, order in FORMS.items()}
        ),
    )


def restore_text(sentinels: Sentinels = SENTINELS) -> str:
    """Build SQL that reverses the FIM transform using only the ``text`` and ``form`` columns."""
    segments_by_form = {}
    for form, order in FORMS.items():
        first, second, third = (literal(getattr(sentinels, name)) for name in order)
        segments = (
            f"substr(substring_index(text, {second}, 1), length({first}) + 1)",
            f"substring_index(substring_index(text, {second}, -1), {third}, 1)",
            f"substring_index(text, {third}, -1)",
        )
        segments_by_form[form] = [
            segments[order.index(s)] for s in ("prefix", "middle", "suffix")
        ]
    return _case_by_form(segments_by_form)


def _case_by_form(segments: dict[str, list[str]]) -> str:
    cases = (
        f"WHEN '{form}' THEN concat({', '.join(exprs)})"
        for form, exprs in segments.items()
    )
    return f"CASE form {' '.join(cases)} ELSE text END"


def _cuts(
    unit: int, text_col: str, first_hash_col: str, second_hash_col: str
) -> Column:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_COLUMNS))
    def find_splits(
        texts: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "one": first_hashes, "other": second_hashes}
        )
        chunks = slice_rows(
            batch, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1) + 1
        )
        splits = np.hstack([_compute_splits(unit, *chunk.columns) for chunk in chunks])
        return pa.StructArray.from_arrays(list(splits), _SPLIT_COLUMNS)

    return find_splits(text_col, first_hash_col, second_hash_col)


def _compute_splits(unit: int, texts: pa.Array, *hashes: pa.Array) -> np.ndarray:
    """Return an array with one row per field in ``_SPLIT_COLUMNS`` and one column per text."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    matrix = WaveletMatrix(
        _classify_bytes(np.frombuffer(data, np.uint8, bounds[-1])), _CLASS_BITS
    )
    starts, ends = bounds[:-1], bounds[1:]
    # The last character always ends a unit, regardless of its class.
    has_text = ends > starts
    n_units = matrix.count(unit, starts, ends - has_text) + has_text
    split_ranks = np.sort([h.to_numpy() % (n_units + 1) for h in hashes], axis=0)
    first, second = (matrix.select(unit, starts, ends, ranks) for ranks in split_ranks)
    spans = (starts, first), (first, second)
    return np.array(
        [n_units, *(matrix.count(UNITS["character"], *span) for span in spans)]
    )


def _classify_bytes(utf8: np.ndarray) -> np.ndarray:
    class_by_byte = np.full(256, UNITS["character"], np.uint8)
    class_by_byte[list(b" \t\v\f\r")], class_by_byte[ord("\n")] = (
        UNITS["word"],
        UNITS["line"],
    )
    classes = class_by_byte[utf8]
    classes[:-1][utf8[1:] & 0xC0 == 0x80] = _CONTINUATION_BYTE
    return classes
