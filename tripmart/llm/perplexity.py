"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus.

The model uses the Chinese restaurant process representation. Each context word has a distribution
over the words that follow it, described by ``customers`` (observed counts) and ``tables`` (latent
counts). Its table counts are the customer counts of a shared parent unigram distribution, which
backs off to a uniform distribution over the vocabulary plus one unknown word. Gibbs sweeps resample
the table counts at both levels, and a token's probability is averaged over sweeps after burn-in.

The model is never pruned or collected on one machine. It uses three kinds of partitions:

- a *shard* holds a subset of the documents as token IDs;
- a *vocabulary partition* assigns IDs to its words and holds their totals and parent table counts;
- a *cell* of the context-by-word grid holds bigram counts, so a frequent word spans many cells.

Partitions exchange packed arrays, with words and bigrams deduplicated per sender, and every step is
materialized to shared storage. All bigrams are resampled in parallel, each conditioned on the other
bigrams' table counts from the previous sweep.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm import batches
from tripmart.llm.arrays import (
    encode,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    stable_argsort,
)
from tripmart.llm.batches import (
    MEBIBYTE,
    block_schema,
    from_blocks,
    block_origins,
    to_blocks,
)
from tripmart.llm.frozen import (
    compress_array,
    compressed_row,
    compressed_schema,
    flat_map_rows,
    materialize,
    decompress_array,
)
from tripmart.llm.seating import PitmanYorProcess
from tripmart.llm.text import NON_SPACE, TextBatch
from tripmart.sources.scratch import new_folder, scratch_scope

_DOC_SCHEMA = "doc_id long, held_out boolean, n_tokens long"
_COUNTED_DOC_SCHEMA = f"{_DOC_SCHEMA}, n_known long, log_counts double"
_BIGRAM_COLUMNS = ("contexts", "menu_sizes", "words", "word_of_dish", "customers")
_REQUEST_COLUMNS = ("shards", "request_counts", "request_steps")
_TOTALS_SCHEMA = block_schema("key", "customers", "tables")
_PSEUDO_COUNT = 0.1


class _ParentCounts(NamedTuple):
    """Total counts of the parent distribution after a sweep."""

    n_customers: int
    n_tables: int
    n_words: int


# Sampler state after a sweep: each cell's table counts and totals, plus partial parent counts.
_STATE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("target", "origin", *_ParentCounts._fields)]
    + [(name, pa.binary()) for name in ("customers", "tables", "seating")]
)


def _conform_to_state_schema(rows: pa.Table) -> pa.Table:
    return pa.concat_tables(
        [_STATE_SCHEMA.empty_table(), rows], promote_options="default"
    )


def _unpack_docs(shard: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(shard["docs"][0].values)


def _with_docs(row: pa.Table, docs: pa.Table) -> pa.Table:
    columns = [column.combine_chunks() for column in docs.columns]
    entries = pa.StructArray.from_arrays(columns, docs.column_names)
    return row.append_column(
        "docs", pa.ListArray.from_arrays([0, len(entries)], entries)
    )


def _training_token_mask(docs: pa.Table) -> np.ndarray:
    return np.repeat(~docs["held_out"].to_numpy(), docs["n_tokens"].to_numpy())


def _sum_by_doc(docs: pa.Table, values: np.ndarray) -> pa.Array:
    return pa.array(
        np.add.reduceat(values, lengths_to_offsets(docs["n_tokens"].to_numpy())[:-1])
    )


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    order = stable_argsort(keys)
    inverse = np.empty(len(keys), np.int64)
    run_starts, counts = find_runs(keys[order])
    inverse[order] = segment_ids(counts)
    return keys[order[run_starts]], inverse


def _align_responses(
    responses: pa.Table, field: str, dtype: type, targets: np.ndarray
) -> np.ndarray:
    """Return response values in request order, given each request's target partition."""
    values = np.empty(len(targets), dtype)
    values[stable_argsort(targets)] = from_blocks(
        responses.sort_by("origin"), field, dtype
    )
    return values


def _tokenize(
    shard_bytes: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard, with tokens as indices into its local vocabulary of word hashes."""
    for batch_idx, batch in enumerate(batches.text_batches(rows, shard_bytes)):
        hashes, lengths = [], []
        for chunk in batches.text_batches([batch]):
            words = TextBatch.of(chunk["text"]).words(NON_SPACE)
            hashes.append(np.insert(words.hashes(), np.cumsum(words.counts), 0))
            lengths.append(words.counts + 1)
        vocabulary, tokens = encode(np.concatenate(hashes))
        docs = (
            pa.table(batch)
            .drop(["text"])
            .append_column("n_tokens", [np.concatenate(lengths)])
        )
        counts = np.bincount(
            tokens[_training_token_mask(docs)], minlength=len(vocabulary)
        )
        shard_id = batch_idx << 32 | TaskContext.get().partitionId()
        row = compressed_row(
            shard_id, tokens=tokens, vocabulary=vocabulary.to_numpy(), counts=counts
        )
        yield from _with_docs(row, docs).to_batches()


@dataclass(frozen=True)
class _CountGrid:
    """Counts words and bigrams across ``side ** 2`` vocabulary partitions and as many cells.

    A word ID is its vocabulary partition ID plus a multiple of the partition count. Unknown words
    have ID 0.
    """

    side: int

    @property
    def parts(self) -> int:
        return self.side**2

    def report_words(self, shard: pa.Table) -> pa.Table:
        hashes = decompress_array(shard, "vocabulary")
        counts = decompress_array(shard, "counts").astype(np.uint32)
        return to_blocks(
            shard["part"][0].as_py(), hashes % self.parts, word=hashes, count=counts
        )

    def count_words(self, blocks: pa.Table) -> pa.Table:
        _, word_idx = _distinct(from_blocks(blocks, "word", np.uint64))
        counts = np.bincount(word_idx, from_blocks(blocks, "count", np.uint32)).astype(
            np.int64
        )
        ranks = (np.cumsum(counts > 0) * (counts > 0)).astype(np.uint32)
        shard_ids = block_origins(blocks, "word", np.uint64)
        return to_blocks(
            blocks["target"][0].as_py(),
            shard_ids,
            word=ranks[word_idx],
            count=counts[word_idx],
        )

    def number_words(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Replace a shard's word hashes with word IDs and aggregate word counts per document."""
        docs = _unpack_docs(shard)
        tokens = decompress_array(shard, "tokens")
        partition_ids = decompress_array(shard, "vocabulary") % self.parts
        counts = _align_responses(responses, "count", np.int64, partition_ids)
        ranks = _align_responses(responses, "word", np.uint32, partition_ids).astype(
            np.int64
        )
        log_counts = np.log10(counts + _PSEUDO_COUNT)
        docs = docs.append_column("n_known", _sum_by_doc(docs, np.sign(counts)[tokens]))
        docs = docs.append_column("log_counts", _sum_by_doc(docs, log_counts[tokens]))
        word_ids = compress_array(
            np.where(counts > 0, ranks * self.parts + partition_ids, 0)
        )
        row = shard.select(["part", "tokens"]).append_column("numbers", [[word_ids]])
        return _with_docs(row, docs)

    def _bigrams(self, shard: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each distinct bigram's cell, context and word, and each token's bigram index.

        The context of a text's first token is the end token of the previous text.
        """
        word_ids, ranks = _distinct(decompress_array(shard, "numbers"))
        tokens = ranks[decompress_array(shard, "tokens")]
        bigram_keys, bigram_idx = _distinct(np.roll(tokens, 1) * len(word_ids) + tokens)
        context_idx, word_idx = np.divmod(bigram_keys, len(word_ids))
        local_ids = (word_ids // self.side).astype(np.uint32)
        grid_coords = word_ids % self.side
        cell_ids = grid_coords[context_idx] * self.side + grid_coords[word_idx]
        return cell_ids, local_ids[context_idx], local_ids[word_idx], bigram_idx

    def report_bigrams(self, shard: pa.Table) -> pa.Table:
        cell_ids, contexts, words, bigram_idx = self._bigrams(shard)
        counts = np.bincount(
            bigram_idx[_training_token_mask(_unpack_docs(shard))],
            minlength=len(cell_ids),
        )
        shard_id = shard["part"][0].as_py()
        return to_blocks(
            shard_id, cell_ids, context=contexts, word=words, count=counts.astype("u4")
        )

    def count_bigrams(self, blocks: pa.Table) -> pa.Table:
        """Aggregate a cell's bigram counts and record which bigrams each shard needs scored."""
        cell_id = blocks["target"][0].as_py()
        words, word_idx = _distinct(
            from_blocks(blocks, "word", np.uint32).astype(np.int64)
        )
        contexts = from_blocks(blocks, "context", np.uint32).astype(np.int64)
        bigram_keys, bigram_idx = _distinct(contexts * len(words) + word_idx)
        contexts, word_idx = np.divmod(bigram_keys, len(words))
        run_starts, bigrams_per_context = find_runs(contexts)
        return compressed_row(
            cell_id,
            contexts=contexts[run_starts] * self.side + cell_id // self.side,
            menu_sizes=bigrams_per_context,
            words=words * self.side + cell_id % self.side,
            word_of_dish=word_idx,
            customers=np.bincount(bigram_idx, from_blocks(blocks, "count", np.uint32)),
            shards=blocks["origin"].to_numpy(),
            request_counts=batches.byte_lengths(blocks["word"]) // 4,
            request_steps=np.diff(bigram_idx, prepend=0) % len(bigram_keys),
        )

    def score(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        cell_ids, _, _, bigram_idx = self._bigrams(shard)
        log_probs = _align_responses(
            responses, "log_chance", np.float32, cell_ids
        ).astype(np.float64)
        docs = _unpack_docs(shard)
        return docs.append_column("score", _sum_by_doc(docs, log_probs[bigram_idx]))


class _BigramCell:
    """The bigram counts of one grid cell. Exchanged totals list contexts first, then words."""

    def __init__(self, row: pa.Table, n_partitions: int):
        contexts, bigrams_per_context, words, self.word, self.customers = (
            decompress_array(row, name) for name in _BIGRAM_COLUMNS
        )
        self.number = row["part"][0].as_py()
        self.context = segment_ids(bigrams_per_context)
        self._is_word = np.arange(len(contexts) + len(words)) >= len(contexts)
        self._ranks, self._parts = np.divmod(np.append(contexts, words), n_partitions)

    def report(self, table_counts: np.ndarray) -> pa.Table:
        """Emit partial totals to the vocabulary partitions.

        The cell's own table counts pass through the shuffle under a negative target key.
        """
        parent_customer_counts = np.bincount(self.word, table_counts)
        customer_counts = np.append(
            np.bincount(self.context, self.customers), parent_customer_counts
        )
        totals = to_blocks(
            self.number,
            self._parts,
            key=(2 * self._ranks + self._is_word).astype(np.uint32),
            customers=customer_counts.astype(np.float32),
            tables=np.bincount(self.context, table_counts, len(customer_counts)).astype(
                np.float32
            ),
        )
        state_row = {
            "target": ~self.number,
            "origin": self.number,
            "tables": compress_array(table_counts),
        }
        return pa.concat_tables(
            [totals, pa.Table.from_pylist([state_row], totals.schema)]
        )

    def totals(self, state: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the (customers, tables) totals per context, and per word at the parent level."""
        counts = [
            _align_responses(state, f, np.float32, self._parts)
            for f in ("customers", "tables")
        ]
        counts = np.array(counts, np.float64)
        return counts[:, ~self._is_word], counts[:, self._is_word]


@dataclass(frozen=True)
class PitmanYor:
    """The priors for both model levels and the Gibbs sampler settings."""

    contexts: PitmanYorProcess = PitmanYorProcess(discount=0.8, strength=10.0)
    parent: PitmanYorProcess = PitmanYorProcess(discount=0.6, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def _parent_chances(
        self, word_totals: np.ndarray, parent_counts: _ParentCounts
    ) -> np.ndarray:
        return self.parent.predict(
            word_totals, parent_counts, 1 / (parent_counts.n_words + 1)
        )

    def seat_cell(
        self,
        n_partitions: int,
        sweep: int,
        parent_counts: _ParentCounts | None,
        row: pa.Table,
        state: pa.Table = None,
    ) -> pa.Table:
        """Resample a cell's table counts. The chain starts with one table per observed bigram."""
        cell = _BigramCell(row, n_partitions)
        if parent_counts is None:
            return cell.report(np.minimum(cell.customers, 1))
        context_totals, word_totals = cell.totals(state)
        other_table_counts = np.maximum(
            context_totals[1][cell.context] - decompress_array(state, "seating"), 0
        )
        parent_probs = self._parent_chances(word_totals, parent_counts)[cell.word]
        rng = np.random.default_rng([self.seed, 2 * sweep, cell.number])
        return cell.report(
            self.contexts.reseat(cell.customers, other_table_counts, parent_probs, rng)
        )

    def seat_parent(
        self, sweep: int, parent_counts: _ParentCounts | None, blocks: pa.Table
    ) -> pa.Table:
        """Aggregate a vocabulary partition, resample its table counts and emit totals to cells."""
        partition_id = blocks["target"][0].as_py()
        if partition_id < 0:
            return _conform_to_state_schema(
                pa.table({"target": [~partition_id], "seating": blocks["tables"]})
            )
        keys = from_blocks(blocks, "key", np.uint32).astype(np.int64)
        customer_counts, table_counts = (
            np.bincount(keys, from_blocks(blocks, field, np.float32)).astype(np.int64)
            for field in ("customers", "tables")
        )
        parent_customer_counts = customer_counts[1::2]
        table_counts[1::2] = np.minimum(parent_customer_counts, 1)
        if parent_counts is not None:
            other_table_counts = np.full(
                len(parent_customer_counts), parent_counts.n_tables - 1
            )
            uniform_probs = np.full(
                len(parent_customer_counts), 1 / (parent_counts.n_words + 1)
            )
            rng = np.random.default_rng([self.seed, 2 * sweep + 1, partition_id])
            table_counts[1::2] = self.parent.reseat(
                parent_customer_counts, other_table_counts, uniform_probs, rng
            )
        responses = to_blocks(
            partition_id,
            block_origins(blocks, "key", np.uint32),
            customers=customer_counts.astype(np.float32)[keys],
            tables=table_counts.astype(np.float32)[keys],
        )
        subtotals = _ParentCounts(
            parent_customer_counts.sum(),
            table_counts[1::2].sum(),
            np.count_nonzero(parent_customer_counts),
        )
        for name, value in subtotals._asdict().items():
            responses = responses.append_column(
                name, [value * (np.arange(responses.num_rows) == 0)]
            )
        return _conform_to_state_schema(responses)

    def predict(
        self,
        n_partitions: int,
        counts_by_sweep: Mapping[int, _ParentCounts],
        row: pa.Table,
        states: pa.Table,
    ) -> pa.Table:
        """Send each shard the log10 of the mean probability of each bigram it requested."""
        cell = _BigramCell(row, n_partitions)
        mean_probs = 0
        for sweep, parent_counts in counts_by_sweep.items():
            state = states.filter(pc.equal(states["sweep"], sweep))
            context_totals, word_totals = cell.totals(state)
            bigram_counts = cell.customers, decompress_array(state, "seating")
            parent_probs = self._parent_chances(word_totals, parent_counts)[cell.word]
            context_totals = context_totals.take(cell.context, axis=1)
            mean_probs += self.contexts.predict(
                bigram_counts, context_totals, parent_probs
            ) / len(counts_by_sweep)
        requested_idx = np.cumsum(decompress_array(row, "request_steps")) % len(
            mean_probs
        )
        shard_ids = np.repeat(
            decompress_array(row, "shards"), decompress_array(row, "request_counts")
        )
        return to_blocks(
            cell.number,
            shard_ids,
            log_chance=np.log10(mean_probs).astype("f4")[requested_idx],
        )


def _run_gibbs_chain(
    model: PitmanYor, cells: DataFrame, n_partitions: int, state_dir: str
) -> tuple[DataFrame, int]:
    """Return per-shard predictions and the vocabulary size, writing each sweep to ``state_dir``."""
    bigrams_by_cell = cells.select("part", *_BIGRAM_COLUMNS).groupBy("part")
    parent_counts = None
    counts_by_sweep = {}
    states = []
    for sweep in range(1 + model.burn_in + model.samples):
        resample = partial(model.seat_cell, n_partitions, sweep, parent_counts)
        if states:
            totals = batches.apply_per_cogroup(
                bigrams_by_cell, states[-1].groupBy("target"), resample, _TOTALS_SCHEMA
            )
        else:
            totals = batches.apply_per_group(bigrams_by_cell, resample, _TOTALS_SCHEMA)
        resample = partial(model.seat_parent, sweep, parent_counts)
        state = batches.apply_per_group(
            totals.groupBy("target"), resample, from_arrow_schema(_STATE_SCHEMA)
        )
        states.append(
            materialize(state, f"{state_dir}/sweep-{sweep}").withColumn(
                "sweep", F.lit(sweep)
            )
        )
        parent_counts = _ParentCounts(
            *(n or 0 for n in states[-1].groupBy().sum(*_ParentCounts._fields).first())
        )
        if sweep > model.burn_in:
            counts_by_sweep[sweep] = parent_counts
    samples_by_cell = reduce(DataFrame.union, states[-model.samples :]).groupBy(
        "target"
    )
    predict = partial(model.predict, n_partitions, counts_by_sweep)
    schema = block_schema("log_chance")
    return (
        batches.apply_per_cogroup(
            cells.groupBy("part"), samples_by_cell, predict, schema
        ),
        parent_counts.n_words,
    )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    shard_bytes: int = 8 * MEBIBYTE,
    tokens_per_cell: int = 1_500_000,
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, and score every row's ``text``.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Words are
    identified by 64-bit hashes. Each output row has ``doc_id``, ``held_out`` and:

    - ``n_tokens``: the token count, of which ``n_known`` occur in the training data;
    - ``train_tokens``: the total token count of all training rows;
    - ``score``: the model's log10 probability of the text, with its per-token ``perplexity``;
    - ``base_score``: the log10 probability under a unigram model with add-0.1 smoothing.

    Null text is treated as empty, a null ``held_out`` is treated as true, and rows are not
    deduplicated. Without training rows both scores are 0. Each task holds ``shard_bytes`` of text
    or the bigrams of about ``tokens_per_cell`` tokens.
    """
    if model.samples < 1 or model.burn_in < 0:
        raise ValueError("the chain needs at least one sample after its burn-in")
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select(F.col("doc_id").cast("long"), held_out, "text")
    results_dir = new_folder(spark, "scores")

    with scratch_scope():
        schema = f"{compressed_schema('tokens', 'vocabulary', 'counts')}, docs array<struct<{_DOC_SCHEMA}>>"
        shards = texts.mapInArrow(partial(_tokenize, shard_bytes), schema)
        shards = materialize(shards, f"{new_folder(spark, 'tokens')}/shards")
        is_held_out = F.col("held_out")
        n_tokens = F.col("n_tokens")
        token_sums = F.sum(n_tokens), F.sum(F.when(~is_held_out, n_tokens))
        total_tokens, train_tokens = (
            n or 0 for n in shards.select(F.inline("docs")).agg(*token_sums).first()
        )
        grid = _CountGrid(max(1, math.ceil(math.sqrt(total_tokens / tokens_per_cell))))

        word_schema = block_schema("word", "count")
        words = flat_map_rows(
            shards.drop("tokens", "docs"), grid.report_words, word_schema
        ).groupBy("target")
        words = batches.apply_per_group(words, grid.count_words, word_schema).groupBy(
            "target"
        )
        schema = f"{compressed_schema('tokens', 'numbers')}, docs array<struct<{_COUNTED_DOC_SCHEMA}>>"
        shards = batches.apply_per_cogroup(
            shards.groupBy("part"), words, grid.number_words, schema
        )
        shards = materialize(shards, f"{results_dir}/shards")

    with scratch_scope():
        chain_dir = new_folder(spark, "chain")
        bigrams = flat_map_rows(
            shards, grid.report_bigrams, block_schema("context", "word", "count")
        )
        schema = compressed_schema(*_BIGRAM_COLUMNS, *_REQUEST_COLUMNS)
        cells = batches.apply_per_group(
            bigrams.groupBy("target"), grid.count_bigrams, schema
        )
        log_probs, n_words = _run_gibbs_chain(
            model, materialize(cells, f"{chain_dir}/cells"), grid.parts, chain_dir
        )
        log_probs = materialize(log_probs, f"{results_dir}/chances").groupBy("target")

    schema = f"{_COUNTED_DOC_SCHEMA}, score double"
    scored = batches.apply_per_cogroup(
        shards.groupBy("part"), log_probs, grid.score, schema
    )
    log_total = math.log10(train_tokens + _PSEUDO_COUNT * (n_words + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - n_tokens * log_total).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / n_tokens).alias("perplexity"),
    )
