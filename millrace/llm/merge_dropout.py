"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

Encoding starts from single characters. A priority queue holds every merge of adjacent symbols that
forms a piece, highest score first and leftmost on ties. When a merge is popped, a keyed hash
decides whether to drop it (Provilkov et al., "BPE-Dropout", 2020). The hash covers the seed,
document, position and merge, so the segmentation varies by seed but is deterministic across
partitionings and task retries. Without dropout the ids match the SentencePiece library's.

No piece can span two characters that are never adjacent in the vocabulary, so a text splits into
short, independent segments with their own queues. Merging is vectorised across segments with NumPy.
"""

import heapq
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.tasks import WorkerSingleton, iter_text_slices
from millrace.llm.texts import to_binary_array, code_points, decode_strings, utf8_bytes
from millrace.llm.tokenizing import SPACE_MARK, has_identity_normalizer, read_tokenizer

_CHUNK_BYTES = 2**18
_IDS_PER_CHUNK = 2**18

# A queue entry packs a merge's rank above this many low bits holding its position in the segment.
_POSITION_BITS = 6
_WIDTHS = (4, 8, 16, 2**_POSITION_BITS)
_NO_MERGE = 2**24
_GOLDEN_GAMMA = int(arrays.GOLDEN_GAMMA)


class SentencePieceCodec:
    """Column functions for a SentencePiece BPE model with byte fallback.

    All are row-wise, so duplicate rows, extra columns and empty inputs need no special handling.
    """

    def __init__(
        self, spark: SparkSession, model: str, tokenizer_dir: str | None = None
    ):
        _, model_proto = read_tokenizer(model, tokenizer_dir)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        if not (
            has_identity_normalizer(processor)
            and processor.is_byte(processor.piece_to_id("<0x00>"))
        ):
            raise ValueError(
                f"{model} cannot be lossless: it normalises or lacks byte pieces"
            )
        self._vocabulary = WorkerSingleton(spark, Vocabulary, model_proto)

    def encode(
        self,
        text: Column | str,
        dropout: float = 0.1,
        seed: int = 0,
        key: Column | None = None,
    ) -> Column:
        """Encode the full text as token ids, dropping each merge with probability ``dropout``.

        Identical texts get the same segmentation unless their ``key`` (e.g. an id, possibly null)
        differs. Null text returns null and empty text an empty array. A literal U+2581, which
        SentencePiece would turn into a space, is encoded as byte pieces so that it round-trips.
        """
        return self._encoded(text, dropout, seed, key, "array<int>", lambda _, ids: ids)

    def round_trip(
        self,
        text: Column | str,
        dropout: float = 0.1,
        seed: int = 0,
        key: Column | None = None,
    ) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and whether decoding is ``lossless``.

        Each chunk is decoded by the worker that encoded it. Chaining :meth:`decode` after
        :meth:`encode` would make every task use a second worker and transfer all its ids to it.
        """
        vocabulary = self._vocabulary

        def check_lossless(texts: pa.Array, ids: pa.Array) -> pa.Array:
            decoded = vocabulary.get().decode(ids)
            matches = pc.equal(
                decoded.cast(pa.large_binary()), texts.cast(pa.large_binary())
            )
            lossless = pc.coalesce(matches, pc.and_(decoded.is_null(), texts.is_null()))
            return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

        return_type = "struct<ids:array<int>, lossless:boolean>"
        return self._encoded(text, dropout, seed, key, return_type, check_lossless)

    def _encoded(
        self,
        text: Column | str,
        dropout: float,
        seed: int,
        key: Column | None,
        return_type: str,
        postprocess: Callable[[pa.Array, pa.Array], pa.Array],
    ) -> Column:
        """Build a column that encodes texts in chunks and applies ``postprocess(texts, ids)``."""
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be from 0 to 1")
        vocabulary = self._vocabulary

        @F.arrow_udf(return_type)
        def encode_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, keys in batches:
                for chunk in iter_text_slices(texts, _CHUNK_BYTES):
                    chunk_texts = decode_strings(texts[chunk])
                    chunk_keys = keys[chunk].to_numpy().view(np.uint64)
                    ids, offsets = vocabulary.get().encode(
                        chunk_texts, chunk_keys, dropout
                    )
                    arrow_offsets = pa.array(offsets, pa.int32())
                    id_lists = pa.ListArray.from_arrays(
                        arrow_offsets, ids, mask=texts[chunk].is_null()
                    )
                    yield postprocess(texts[chunk], id_lists)

        text = (F.col(text) if isinstance(text, str) else text).cast("string")
        hash_cols = [F.lit(seed).cast("bigint"), text] + ([] if key is None else [key])
        return encode_batches(text, F.xxhash64(*hash_cols))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Returns null for a null array or any null or out-of-range id.

        Control pieces produce no output, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = id_lists.value_lengths().fill_null(0).to_numpy()
                for chunk in arrays.slices(lengths, _IDS_PER_CHUNK):
                    yield vocabulary.get().decode(id_lists[chunk])

        return decode_batches(ids)


class Vocabulary:
    """Lookup tables for a model's pieces. The extra id ``size`` marks out-of-vocabulary characters."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.size = len(model)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            n for n in range(self.size) if not any(check(n) for check in special_checks)
        ]
        piece_ids = dict(zip(model.id_to_piece(normal_ids), normal_ids))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{n:02X}>" for n in range(256)]), np.int32
        )

        id_to_bytes = {
            n: piece.replace(SPACE_MARK, " ").encode() for piece, n in piece_ids.items()
        }
        id_to_bytes |= {n: bytes([byte]) for byte, n in enumerate(self.byte_ids)}
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._spellings = pa.array([id_to_bytes.get(n, b"") for n in range(self.size)])

        # Rank pieces by descending score. The extra last entry handles the -1 from a lookup miss.
        self.ranks = np.full(self.size + 1, _NO_MERGE, np.int32)
        self.ranks[normal_ids] = np.unique(
            [-model.get_score(n) for n in normal_ids], return_inverse=True
        )[1]
        merges = np.array(
            [
                (piece_ids[piece[:split]], piece_ids[piece[split:]], n)
                for piece, n in piece_ids.items()
                for split in range(1, len(piece))
                if piece[:split] in piece_ids and piece[split:] in piece_ids
            ],
            np.int32,
        ).reshape(-1, 3)
        self.merges = {(a, b): (int(self.ranks[n]), n) for a, b, n in merges.tolist()}
        # Most lookups miss, and a low load factor lets them stop at the first probe.
        self._merges = arrays.HashTable.empty(4 * len(merges), np.int32)
        self._merges.add(self._pair(*merges.T[:2])[::-1], merges[::-1, 2])

        self._symbols = np.full(0x110000, self.size, np.int32)
        for piece in (piece for piece in piece_ids if len(piece) == 1):
            self._symbols[ord(piece.replace(SPACE_MARK, " "))] = piece_ids[piece]
        self._letters = np.zeros(self.size + 1, np.int32)
        bigrams = np.array(
            [
                (piece_ids.get(a, 0), piece_ids.get(b, 0))
                for piece in piece_ids
                for a, b in zip(piece, piece[1:])
            ]
        ).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._may_touch = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._may_touch[tuple(self._letters[bigrams].T)] = True

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or -1 if the pair cannot be merged."""
        return self._merges.get(self._pair(left, right))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) * (self.size + 1) + right).view(np.uint64)

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as flat token ids and offsets; ``keys`` holds each text's dropout hash key."""
        codepoints, offsets = code_points(
            [f" {text}" if text else "" for text in texts]
        )
        symbols = self._symbols.take(codepoints)
        alphabet_ids = self._letters.take(symbols)
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self._may_touch.take(
            alphabet_ids[:-1] * len(self._may_touch) + alphabet_ids[1:]
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        lengths = np.diff(offsets)
        position_keys = arrays.concat_ranges(keys.view(np.int64), lengths).view(
            np.uint64
        )
        _BpeMerger(self, symbols, position_keys, dropout).run(
            segment_offsets[:-1], np.diff(segment_offsets)
        )

        starts = np.flatnonzero(symbols >= 0)
        return self._spell_in_bytes(
            symbols[starts], codepoints[starts], starts.searchsorted(offsets)
        )

    def _spell_in_bytes(
        self, ids: np.ndarray, codepoints: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with UTF-8 byte pieces."""
        is_oov = ids == self.size
        oov_codepoints = codepoints[is_oov]
        widths = np.ones(len(ids), np.int64)
        widths[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_codepoints, "right"
        )
        oov_bytes = oov_codepoints.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, widths)
        ids[ids == self.size] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return ids, arrays.lengths_to_offsets(widths)[offsets]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_invalid = (ids < 0) | (ids >= self.size)
        data, byte_offsets = utf8_bytes(
            self._spellings.take(np.where(is_invalid, 0, ids))
        )
        texts = [
            text.removeprefix(" ")
            for text in decode_strings(to_binary_array(data, byte_offsets[offsets]))
        ]
        is_null = id_lists.is_null().to_numpy(False) | (
            arrays.row_sums(is_invalid, offsets) > 0
        )
        return pa.array(texts, pa.string(), mask=is_null)


class _BpeMerger:
    """Merges ``symbols`` in place, storing a piece's id at its first character and -1 at the rest.

    ``position_keys`` holds each character's document key plus its offset in the document.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._places = position_keys
        self._skip_below = round(dropout * 2**32)

    def run(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges to every segment, batching the short segments by length."""
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            segments = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(segments):
                self._merge_side_by_side(starts[segments], lengths[segments])
        for segment in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_long(int(starts[segment]), int(lengths[segment]))

    def _goes_ahead(
        self, char_indices: np.ndarray, left: np.ndarray, merged: np.ndarray
    ) -> np.ndarray:
        """Return whether merging ``left`` into ``merged`` at ``char_indices`` survives dropout."""
        merge_keys = (left.astype(np.int64) << 32 | merged).view(np.uint64)
        return (
            arrays.mix64(self._places[char_indices] * arrays.GOLDEN_GAMMA ^ merge_keys)
            >> 32
            >= self._skip_below
        )

    def _merge_side_by_side(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge short segments as columns of a grid, popping each queue's best merge per iteration.

        A cell's flat index is ``position * num_segments + segment``. The extra last row (also row
        -1) and the cells past the end of a segment are padded with a symbol that never merges.
        """
        vocabulary = self._vocabulary
        num_segments = len(starts)
        positions = np.arange(lengths.max() + 1, dtype=np.int32).repeat(num_segments)
        used_cells = np.flatnonzero(positions.reshape(-1, num_segments) < lengths)
        char_indices = (positions.reshape(-1, num_segments) + starts).ravel()
        grid = np.full(len(positions), vocabulary.size, np.int32)
        grid[used_cells] = self._symbols[char_indices[used_cells]]
        next_cell = np.arange(num_segments, len(grid) + num_segments)
        prev_cell = np.arange(-num_segments, len(grid) - num_segments)
        candidate_ids = np.full(len(grid), -1, np.int32)
        queue = np.full(len(grid), _NO_MERGE << _POSITION_BITS, np.int32)

        def enqueue_merges(
            cells: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            candidate_ids[cells] = merged = vocabulary.merged(left, right)
            queue[cells] = (
                vocabulary.ranks.take(merged) << _POSITION_BITS | positions[cells]
            )

        enqueue_merges(used_cells, grid[used_cells], grid[used_cells + num_segments])
        while True:
            heads = queue.reshape(-1, num_segments).min(axis=0)
            active_segments = np.flatnonzero(heads < _NO_MERGE << _POSITION_BITS)
            if not len(active_segments):
                break
            cells = (heads[active_segments] & (2**_POSITION_BITS - 1)) * np.int64(
                num_segments
            ) + active_segments
            queue[cells] = _NO_MERGE << _POSITION_BITS
            cells = cells[
                self._goes_ahead(char_indices[cells], grid[cells], candidate_ids[cells])
            ]
            right_cells = next_cell[cells]
            predecessors = prev_cell[cells]
            grid[cells] = merged = candidate_ids[cells]
            grid[right_cells], queue[right_cells] = -1, _NO_MERGE << _POSITION_BITS
            next_cell[cells] = successors = next_cell[right_cells]
            prev_cell[successors] = cells
            enqueue_merges(cells, merged, grid[successors])
            enqueue_merges(predecessors, grid[predecessors], merged)
        self._symbols[char_indices[used_cells]] = grid[used_cells]

    def _merge_long(self, start: int, length: int) -> None:
        """Merge one long segment in O(n log n) time, using a heap as the priority queue."""
        merges = self._vocabulary.merges
        start_key = int(self._places[start])
        symbols = [*self._symbols[start : start + length].tolist(), -1]
        next_pos = array("q", range(1, length + 2))
        prev_pos = array("q", range(-1, length))
        queue = []

        def enqueue_merge(pos: int) -> None:
            if pos >= 0 and (
                merge := merges.get((symbols[pos], symbols[next_pos[pos]]))
            ):
                heapq.heappush(queue, merge[0] * length + pos)

        for pos in range(length):
            enqueue_merge(pos)
        while queue:
            rank, pos = divmod(heapq.heappop(queue), length)
            current_rank, merged = merges.get(
                (symbols[pos], symbols[next_pos[pos]]), (None, None)
            )
            if current_rank != rank:
                continue
            dropout_hash = arrays.mix64_scalar(
                (start_key + pos) * _GOLDEN_GAMMA ^ (symbols[pos] << 32 | merged)
            )
            if dropout_hash >> 32 >= self._skip_below:
                symbols[pos], symbols[next_pos[pos]] = merged, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                enqueue_merge(prev_pos[pos])
                enqueue_merge(pos)
        self._symbols[start : start + length] = symbols[:length]
