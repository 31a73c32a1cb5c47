"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillflow.llm.batches import limit_arrow_batch_size
from tillflow.llm.expressions import coalesce_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_DOCUMENTS_PER_BATCH = 1024
_TEXTS_PER_CALL = 64
_WORD_IDS_SCHEMA = pa.schema([("word", pa.string()), ("ids", pa.binary())])
_MAX_CACHE_BYTES = 32 * 1024**2
_MAX_CACHED_WORD_LENGTH = 32
_MAX_CHUNKS = 64
# Latin letters followed by optional punctuation.
_PLAIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[[:punct:]]*)$"
_PROBE_TEXT = "One two,  three's\n\nÉTÉ!!\t5 6."


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split every ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one piece
    containing only ``eos_id``. Rows are processed independently, even with a null or duplicate id,
    and other columns are ignored. Only the driver reads ``tokenizer_file``.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = max_length * TOKEN_ID_DTYPE.itemsize
    # Python workers reuse their copy of a broadcast, so the word cache persists across tasks.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_file), [])
    )

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_idx, byte_offset in enumerate(range(0, len(ids), piece_bytes)):
            chunk = ids[byte_offset : byte_offset + piece_bytes]
            yield doc_id, piece_idx, piece_idx * max_length, len(
                chunk
            ) // TOKEN_ID_DTYPE.itemsize, chunk

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = make_text_encoder(*broadcast_state.value)
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                doc_ids, texts = batch.slice(offset, _DOCUMENTS_PER_BATCH).columns
                pieces = [
                    piece
                    for doc_id, ids in zip(
                        doc_ids.to_pylist(), encode(texts), strict=True
                    )
                    for piece in split_into_pieces(doc_id, ids + eos_bytes)
                ]
                yield pa.record_batch(
                    list(zip(*pieces, strict=True)), schema=arrow_schema
                )

    texts_df = docs_df.select(
        docs_df["doc_id"].cast("bigint"), coalesce_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, schema)


def make_text_encoder(
    tokenizer: Tokenizer,
    cache: list[pa.RecordBatch],
    max_cache_bytes: int = _MAX_CACHE_BYTES,
) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as packed token ids.

    If a probe shows that the tokenizer ignores whitespace and case and splits off punctuation, a
    word's ids are independent of context. In that case only a batch's distinct, uncached words are
    tokenized, which is many times faster. They are added to ``cache`` until it reaches
    ``max_cache_bytes``. The cache uses Arrow columns, which take far less memory than a dict.
    """

    def encode(texts: Iterable[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def update_cache(entries: pa.RecordBatch) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.utf8_length(entries["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        if len(cacheable) and sum(chunk.nbytes for chunk in cache) < max_cache_bytes:
            cache.append(cacheable)
        if len(cache) > _MAX_CHUNKS:
            cache[:] = [pa.concat_batches(cache)]

    def get_token_ids(words: pa.Array) -> pa.Array:
        distinct = words.unique()
        cache_table = pa.Table.from_batches(cache, _WORD_IDS_SCHEMA)
        hits = cache_table.filter(pc.is_in(cache_table["word"], distinct))
        misses = distinct.filter(
            pc.invert(pc.is_in(distinct, hits["word"]))
        ).to_pylist()
        new_entries = pa.record_batch([misses, encode(misses)], schema=_WORD_IDS_SCHEMA)
        update_cache(new_entries)
        lookup = pa.concat_batches([*hits.to_batches(), new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def encode_by_word(texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        stems, suffixes = pc.extract_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stems = get_token_ids(
            pc.coalesce(pc.utf8_lower(stems), dict_encoded.dictionary)
        )
        ids = pc.binary_join_element_wise(
            stems, get_token_ids(suffixes.fill_null("")), b""
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    if encode([_PROBE_TEXT]) == encode_by_word(pa.array([_PROBE_TEXT])):
        return encode_by_word
    return lambda texts: encode(texts.to_pylist())
