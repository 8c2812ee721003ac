"""Language identification by compression.

Text compresses best with a dictionary in its own language. Each language's dictionary is plain sample text,
used as raw content by Zstandard. The language whose dictionary makes the text smallest is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docmart.llm.arrow import texts
from docmart.llm.sampling import label_counts, labelled_sample

#: Texts are compressed in pieces of this many bytes, so that a long text can't replace the dictionary by its own start.
PIECE = 4096
#: Texts up to this many bytes are compressed at the highest level, which finds matches of three bytes.
SHORT = 512
UNKNOWN = "und"
#: White space becomes a space, and other ASCII characters that are no letters go.
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_OTHER = bytes(c for c in range(128) if not chr(c).isalpha() and not chr(c).isspace())


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(_SPACES, _OTHER)


@dataclass
class LanguageModel:
    """Sample text of each language, the most common language first. Compressors are built where they are used and not sent along."""

    samples: dict[str, bytes]
    _built: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {"samples": self.samples, "_built": []}

    def sizes(self, text: bytes) -> np.ndarray:
        """The text's compressed size with each language's dictionary, in the order of ``samples``."""
        if not self._built:
            for level in (9, 19):
                row = []
                for sample in self.samples.values():
                    words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                    words.precompute_compress(level=level)
                    row.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
                self._built.append(row)
        tools = self._built[len(text) <= SHORT]
        return sum(np.array([len(c.compress(text[i:i + PIECE])) for c in tools]) for i in range(0, len(text), PIECE))


def _dictionary(parts: set[bytes], size: int) -> bytes:
    """At most ``size`` bytes with an equal share of each text; what short texts leave over goes to longer ones."""
    left, taken = size, []
    for n, part in enumerate(sorted(parts, key=lambda p: (len(p), p))):
        taken.append(part[:max(0, left // (len(parts) - n) - 1)])
        left -= len(taken[-1]) + 1
    # In the order of a hash, as texts that begin alike would stand together otherwise.
    return b"\n".join(sorted(taken, key=lambda p: blake2b(p).digest()))[:size]


def learn(docs: DataFrame, *, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", per_language: int = 100,
          dictionary_bytes: int = 1 << 16, max_chars: int = 4000) -> LanguageModel:
    """Dictionaries of at most ``dictionary_bytes`` from about ``per_language`` texts of each language.

    Equal texts count once, and each has the same share of its dictionary. ``max_chars`` bounds what is read of one
    text. Rows without language or text teach nothing.
    """
    counts = label_counts(docs, lang_col)
    parts: dict[str, set[bytes]] = {lang: set() for lang in counts}
    for lang, text in labelled_sample(docs, docs, counts, label_col=lang_col, per_label=per_language, max_chars=max_chars,
                                      id_col=id_col, text_col=text_col):
        parts[lang].add(_letters(text))
    # Zstandard refuses content under eight bytes.
    return LanguageModel({lang: _dictionary(p, dictionary_bytes).ljust(8) for lang, p in parts.items() if p})


def classify(text: str, model: LanguageModel) -> tuple[str, float]:
    """The language and a score from 0 to 1: how sure the choice is against the next best one."""
    if not model.samples or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    sizes = model.sizes(_letters(text))
    best = int(sizes.argmin())
    # Each byte saved halves what the other languages are thought likely to be.
    return list(model.samples)[best], float(1 / np.exp2(np.maximum(sizes[best] - sizes, -1000.0)).sum())


def identify(docs: DataFrame, model: LanguageModel, *, min_score: float = 0.6, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Each row's id, ``language``, ``score`` and whether the choice is ``rejected`` for its narrow margin.

    The whole text is read. A text that is NULL or has no letter is ``und`` with score 0, and rejected; so is
    every text if the model knows no language. Between equal sizes the most common language is named, with a
    score of at most a half. Repeated rows and NULL ids stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [classify(t, model) for t in texts(b, text_col)]
            score = np.array([s for _, s in found], np.float64)
            yield pa.RecordBatch.from_arrays(
                [b.column(id_col), pa.array([x for x, _ in found], pa.string()), pa.array(score), pa.array(score < min_score)],
                [id_col, "language", "score", "rejected"])

    schema = T.StructType([docs.schema[id_col], T.StructField("language", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
