"""Token ids of whole texts in binary files, frequent ids in one byte.

Ids are replaced by their rank among the corpus's ids, most frequent first, and each rank is written
with as few whole bytes as it needs. A separate stream of control bytes holds the lengths, four to a
byte, so a reader decodes all values of a block at once with table lookups and no branches.

The files are Parquet, so that any store Spark writes to can hold them. A row is a block of documents
in ascending order of id: `doc_ids`, `counts` (tokens of each), `start` (tokens before the block),
`control` and `data`. The folder `ranks` beside them holds the id of each rank.
"""

from __future__ import annotations

import os
import re
import sys
import types
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.documents import identified
from streamfit.llm.words import release_memory
from streamfit.session import checkpoint_root, work_path
from streamfit.sources.tables import read_table

#: Tokens after which a block of documents ends.
BLOCK_TOKENS = 1 << 20
#: Bytes of text that are encoded at once, and the parts in which a longer text is encoded.
TEXT_BYTES = 1 << 20
_PARTS = re.compile(rb"(?s).{1,%d}\S*" % TEXT_BYTES)
#: Bytes that the pieces which a worker process remembers may take.
PIECE_BYTES = 72 << 20
#: What a remembered piece takes besides its letters and ids: a string, a number and their place in a table.
_ENTRY_BYTES = 170
#: Kinds of characters. A word with a character of the last kind is not split here.
_UNSEEN, _SPACE, _LETTER, _NUMBER, _OTHER, _WHOLE = range(6)


class WordEncoder:
    """Encodes many texts at once by their distinct pieces, and remembers what each piece gives.

    The tokenizer splits at white space and never looks past it. Inside a word it splits between runs
    of letters, single numbers and runs of other characters, and its merge model sees only these
    pieces. The tokenizer itself tells a character's kind and lower case. Words that it may treat
    otherwise go through it whole and unchanged: those with apostrophes, special tokens, or characters
    that can combine with their neighbours.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self.lower = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._forget()

    def _forget(self) -> None:
        """Start with no pieces. The ids of piece `k` are `ids[ends[k]:ends[k + 1]]`."""
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.piece_bytes = array("I"), array("q", [0]), 0

    def _see(self, char: str) -> None:
        """Note a character's kind and lower case. Marks and Hangul jamo can combine with the character before."""
        plain, split = self.tokenizer.normalizer.normalize_str(char), self.tokenizer.pre_tokenizer.pre_tokenize_str
        combines = unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn") or "\u1100" <= char <= "\u11ff" or "\ud7b0" <= char <= "\ud7ff"
        if plain == " ":
            kind = _SPACE
        elif char == "'" or combines or len(plain) != 1:
            kind = _WHOLE
        else:
            kind = _LETTER if len(split("a" + plain)) == 1 else _OTHER if len(split("!" + plain)) == 1 else _NUMBER
            self.lower[ord(char)] = ord(plain)
        self.kinds[ord(char)] = kind

    def _learn(self, pieces: list[str], whole: bool) -> None:
        """Remember the ids of new pieces, or of words that are not split."""
        merge = self.tokenizer.model.tokenize
        for lo in range(0, len(pieces), 100):
            some = pieces[lo:lo + 100]
            if whole:
                found = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in some]
            else:
                joined = " ".join(some)
                plain = joined.isascii() and joined.isprintable()
                found = [[t.id for t in merge(p)] for p in (some if plain else self._byte_letters(joined).split(self._byte_letters(" ")))]
            self.known.update(zip(some, range(len(self.ends) - 1, len(self.ends) - 1 + len(some))))
            self.ends.extend(accumulate(map(len, found), initial=self.ends.pop()))
            self.ids.extend(chain.from_iterable(found))
            self.piece_bytes += len("".join(some)) + _ENTRY_BYTES * len(some)

    def _byte_letters(self, text: str) -> str:
        """The text with each byte as the letter that stands for it in the merge model; printable ASCII letters stand for themselves."""
        return self.bytes.pre_tokenize_str(text)[0][0]

    def _split(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the text's pieces start, their letters one after the other, where each starts in these, and which are whole words."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self.kinds[codes]
        if not kinds.all():
            for code in np.unique(codes[kinds == _UNSEEN]).tolist():
                self._see(chr(code))
            kinds = self.kinds[codes]
        filled, letters = kinds != _SPACE, self.lower[codes]
        starts = kinds == _NUMBER
        starts[0] = True
        starts[1:] |= kinds[1:] != kinds[:-1]
        odd = kinds == _WHOLE
        if "<|" in text:
            odd[:-1] |= (codes[:-1] == ord("<")) & (codes[1:] == ord("|"))
        if odd.any():
            word = np.cumsum(~filled, dtype=np.int32)
            is_odd = np.zeros(word[-1] + 1, bool)
            is_odd[word[odd]] = True
            odd = is_odd[word] & filled
            starts[odd] = False
            starts[1:] |= odd[1:] & ~filled[:-1]
            starts[0] = True
            letters = np.where(odd, codes, letters)
        starts &= filled
        at = np.flatnonzero(starts)
        return at, letters[filled], np.flatnonzero(starts[filled]), odd[at]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.piece_bytes > PIECE_BYTES:
            self._forget()
        at, letters, offsets, odd = self._split("\n".join([*texts, ""]))
        offsets = np.append(offsets, len(letters)) * 4
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        which, distinct = found.indices.to_numpy(), found.dictionary
        bounds = (np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1) // 4).tolist()
        joined = b"".join(distinct.buffers()[2:]).decode("utf-32-le") if len(distinct) else ""
        pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]

        is_whole = np.zeros(len(pieces), bool)
        is_whole[which[odd]] = True
        place = np.array([self.known.get(p, -1) for p in pieces], np.int64)
        for whole in (False, True):
            new = np.flatnonzero((place < 0) & (is_whole == whole))
            place[new] = np.arange(len(new)) + len(self.ends) - 1
            self._learn([pieces[i] for i in new.tolist()], whole)
        lists = pa.LargeListArray.from_arrays(np.array(self.ends), np.array(self.ids, "<u4")).take(pa.array(place[which]))
        ids, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = [0, *ends[np.searchsorted(at, text_ends)].tolist()]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: bytes) -> bytes:
        """The text's ids; a long text is cut at white space."""
        return b"".join([self.encode_all([part.decode()])[0] for part in _PARTS.findall(text)])


def _encoder(tokenizer_json: str) -> WordEncoder:
    """This worker process's encoder, kept between tasks with the words it knows until `_forget_encoder`."""
    kept = sys.modules.setdefault("streamfit_worker_state", types.ModuleType("streamfit_worker_state"))
    if getattr(kept, "made_from", None) != tokenizer_json:
        kept.encoder, kept.made_from = WordEncoder(tokenizer_json), tokenizer_json
    return kept.encoder


def _forget_encoder() -> None:
    """Free this worker process's encoder; later stages and jobs run in the same processes."""
    if sys.modules.pop("streamfit_worker_state", None):
        release_memory()


def _grouped(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in groups of at most `TEXT_BYTES`; a longer text is alone."""
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        text = text.as_py() or b""
        if group and size + len(text) > TEXT_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _tokenize(tokenizer_json, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = _encoder(tokenizer_json.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            release_memory()
            lo = 0
            for texts in _grouped(batch["text"]):
                found = encoder.encode_all([t.decode() for t in texts]) if len(texts) > 1 else [encoder.encode(texts[0])]
                ids = [x + end for x in found]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, len(ids)), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(_pack, ids), pa.binary())], ["doc_id", "n_tokens", "ids"])
                lo += len(ids)
    return run


def _pack(ids: bytes) -> bytes:
    return pa.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _forget_encoder()
    for batch in batches:
        if len(batch):
            n = np.bincount(np.concatenate([_unpack(x.as_py(), k) for x, k in zip(batch["ids"], batch["n_tokens"].to_pylist())]))
            ids = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"id": ids, "n": n[ids]})


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(ranks, "<u4")
    length = 1 + (values > 0xFF) + (values > 0xFFFF).astype(np.int64) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]].tobytes()


#: The lengths of the four values that each control byte stands for, and the bits that a length keeps.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_KEPT_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` values that `encode_ranks` wrote."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    padded = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    wide = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    return wide[np.cumsum(length) - length] & _KEPT_BITS[length]


_BLOCK = "start long, doc_ids array<long>, counts array<long>, control binary, data binary"


def _write_blocks(rank_of, before: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, doc_ids, ids, size = None, [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal start, doc_ids, ids, size
            control, data = encode_ranks(rank_of.value[np.concatenate(ids)])
            out = {"start": [start], "doc_ids": [doc_ids], "counts": [[len(x) for x in ids]], "control": [control], "data": [data]}
            start, doc_ids, ids, size = start + size, [], [], 0
            return pa.RecordBatch.from_pydict(out)

        _forget_encoder()
        for batch in batches:
            if start is None and len(batch):
                start = before[batch["part"][0].as_py()]
            for doc_id, n, packed in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                ids.append(_unpack(packed.as_py(), n))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
        if doc_ids:
            yield block()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Write the token ids of every text under `path`, in ascending order of `doc_id`, each ending with `end_id`.

    Null and empty texts give the end id alone. Rows without an id are left out, rows that repeat an
    id are written one after the other, and other columns are ignored. An empty table gives no blocks.
    """
    spark = docs.sparkSession
    sc = spark.sparkContext
    checkpoint_root(spark)
    ordered = identified(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(_tokenize(sc.broadcast(tokenizer_json), end_id), "doc_id long, n_tokens long, ids binary").checkpoint()

    # One row for each id of the vocabulary, and one for each partition.
    counted = tokens.select("n_tokens", "ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id")
    by_rank = np.array([r.id for r in counted.collect()], np.int64)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    placed = tokens.withColumn("part", F.spark_partition_id())
    before, total = {}, 0
    for part, n in sorted(placed.groupBy("part").agg(F.sum("n_tokens")).collect()):
        before[part], total = total, total + n
    placed.mapInArrow(_write_blocks(sc.broadcast(rank_of), before), _BLOCK).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(by_rank.tolist(),)], "ids array<long>").write.parquet(f"{path}/ranks")


def _read_blocks(by_rank):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_encoder()
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["counts"], np.int64)
                ids = by_rank.value[decode_ranks(block["control"], block["data"], int(counts.sum()))]
                ends = np.cumsum(counts)
                for lo in range(0, len(counts), 1000):
                    part = slice(lo, lo + 1000)
                    starts = ends[part] - counts[part]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(block["doc_ids"][part], pa.int64()), pa.array(starts + block["start"]), pa.array(counts[part]),
                        pa.array([ids[a:b] for a, b in zip(starts, ends[part])], pa.list_(pa.int32()))], ["doc_id", "start", "n_tokens", "ids"])
    return run


def _read_sums(by_rank):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _read_blocks(by_rank)(batches):
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4")) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def _ranks(spark: SparkSession, path: str):
    return spark.sparkContext.broadcast(np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], np.int32))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents written under `path`: `doc_id`, `start` (ids of all before it), `n_tokens` and `ids`."""
    return spark.read.schema(_BLOCK).parquet(f"{path}/blocks").mapInArrow(_read_blocks(_ranks(spark, path)), "doc_id long, start long, n_tokens long, ids array<int>")


def token_file_sums(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `ids_crc32` of the documents written under `path`, to check files against each other."""
    return spark.read.schema(_BLOCK).parquet(f"{path}/blocks").mapInArrow(_read_sums(_ranks(spark, path)), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents to new token files in the shared work folder and return the sums read back from them.

    `tokenizer_file` defaults to `word_bpe_49k.json` in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = work_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_json)
    return token_file_sums(spark, path)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands in the corpus's token files, how long it is, and a sum of its ids."""
    return tokenized(read_table(spark, root, "documents"))
