"""Train a window network on every token of a corpus, independently of how it is partitioned.

Texts are hash-bucketed into lanes of a fixed number of tokens. In each step, a subset of lanes runs
AdaGrad independently from the same state. Their weight deltas are averaged, weighted by their
squared gradients (Agarwal et al., 2014), which also carry over to the next step. Each step uses
half as many lanes as all previous steps combined, so the step count is logarithmic in corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    decode_varints,
)
from reelshelf.llm.runtime import broadcast_with_code, stage, use_small_batches
from reelshelf.llm.window_network import CONTEXT_RADIUS, WindowNetwork
from reelshelf.sources.scratch import release_scratch_tables

_LEARNING_RATE = 0.1
# The mini-batch size is this fraction of the tokens seen so far, clipped to _UPDATE_TOKENS.
_UPDATE_FRACTION = 1 / 256
_UPDATE_TOKENS = (1024, 16_384)
_WEIGHTS_PER_BLOCK = 4096
_BLOCK_SCHEMA = "block long, sums array<float>"


@dataclass(frozen=True)
class _TrainingState:
    weights: np.ndarray
    # AdaGrad's sums of squared gradients.
    squares: np.ndarray
    tokens_seen: int


def pad_tokens(
    network: WindowNetwork, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad both sides of each text. Return the padded array and the token positions within it."""
    text_numbers = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    positions = np.arange(len(tokens)) + CONTEXT_RADIUS * text_numbers
    padded = np.full(
        len(tokens) + CONTEXT_RADIUS * len(offsets), network.padding, np.int32
    )
    padded[positions] = tokens
    return padded, positions


def train(
    network: WindowNetwork,
    texts: DataFrame,
    n_tokens: int,
    lane_tokens: int,
    epochs: int,
) -> np.ndarray:
    """Return the weights after `epochs` passes over the distinct packed `tokens` in `texts`."""
    weights = network.initial_weights()
    n_lanes = -(-n_tokens // lane_tokens)
    if not n_lanes * epochs:
        return weights
    step_offsets = [0]
    while step_offsets[-1] < n_lanes:
        step_offsets.append(
            min(step_offsets[-1] + max(step_offsets[-1] // 2, 1), n_lanes)
        )

    # Deduplicate within each lane so that repeated texts don't inflate its size.
    lanes = texts.groupBy(
        F.pmod(F.xxhash64("tokens"), F.lit(n_lanes)).alias("lane")
    ).agg(F.sort_array(F.collect_set("tokens")).alias("texts"))
    step = (
        F.size(F.filter(F.lit(step_offsets), lambda start: start <= F.col("lane"))) - 1
    )
    lanes = stage(lanes.withColumn("step", step), "lanes", partition_by=["step"])
    state = _TrainingState(weights, np.ones_like(weights), 0)
    for _ in range(epochs):
        for step, (start, end) in enumerate(pairwise(step_offsets)):
            step_lanes = lanes.filter(F.col("step") == step)
            state = _run_training_step(
                network, state, step_lanes, end - start, n_tokens // n_lanes
            )
    release_scratch_tables(lanes)
    return state.weights


def _run_training_step(
    network: WindowNetwork,
    state: _TrainingState,
    lanes: DataFrame,
    n_lanes: int,
    lane_tokens: int,
) -> _TrainingState:
    use_small_batches(lanes.sparkSession)
    state_bc = broadcast_with_code(lanes.sparkSession, state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (n.as_py(), texts.values)
            for batch in batches
            for n, texts in zip(*batch.columns)
        )
        sums = np.ravel(
            sum(_train_lane(network, state_bc.value, *lane) for lane in rows)
        )
        if len(sums) > 1:
            offsets = np.append(np.arange(0, len(sums), _WEIGHTS_PER_BLOCK), len(sums))
            blocks = np.arange(len(offsets) - 1)
            yield pa.record_batch(
                {"block": blocks, "sums": to_list_array(offsets, sums)}
            )

    partial_sums = lanes.select("lane", "texts").mapInArrow(
        train_partition, _BLOCK_SCHEMA
    )
    totals = (
        partial_sums.repartition("block")
        .mapInArrow(_sum_blocks, _BLOCK_SCHEMA)
        .toArrow()
    )
    state_bc.destroy()
    if not len(totals):
        return state
    weighted_deltas, sq_grads = flatten_lists(totals.sort_by("block")["sums"])[
        0
    ].reshape(2, -1)
    return _TrainingState(
        state.weights
        + weighted_deltas / np.maximum(sq_grads, np.finfo(np.float32).tiny),
        state.squares + sq_grads / n_lanes,
        state.tokens_seen + n_lanes * lane_tokens,
    )


def _train_lane(
    network: WindowNetwork, state: _TrainingState, lane: int, texts: pa.Array
) -> np.ndarray:
    """Run one AdaGrad pass over a lane. Return the weighted deltas and their weighting factors.

    Each delta is weighted by the squared gradients accumulated during this pass.
    """
    tokens, positions = pad_tokens(network, *decode_varints(texts))
    positions = np.random.default_rng([state.tokens_seen, lane]).permutation(positions)
    batch_size = int(np.clip(state.tokens_seen * _UPDATE_FRACTION, *_UPDATE_TOKENS))
    weights = state.weights.copy()
    sq_grads = state.squares.copy()
    gradient, buffer = np.zeros((2, len(weights)), np.float32)
    for start in range(0, len(positions), batch_size):
        gradient[:] = 0
        network.log_probabilities(
            weights, tokens, positions[start : start + batch_size], gradient
        )
        sq_grads += np.square(gradient, out=buffer)
        gradient /= np.sqrt(sq_grads, out=buffer)
        weights += np.multiply(gradient, _LEARNING_RATE, out=buffer)
    sq_grads -= state.squares
    return np.array([(weights - state.weights) * sq_grads, sq_grads])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the per-task partial sums of each block in one streaming pass."""
    totals = {}
    for batch in batches:
        sums, offsets = flatten_lists(batch["sums"])
        partial_sums = np.split(sums.astype(np.float64), offsets[1:-1])
        for block, partial_sum in zip(batch["block"].tolist(), partial_sums):
            totals[block] = totals.get(block, 0) + partial_sum
    if totals:
        offsets = lengths_to_offsets([len(total) for total in totals.values()])
        sums = to_list_array(
            offsets, np.concatenate(list(totals.values()), dtype=np.float32)
        )
        yield pa.record_batch({"block": list(totals), "sums": sums})
