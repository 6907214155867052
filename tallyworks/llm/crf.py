"""Batched forward-backward inference for linear-chain conditional random fields."""

import numpy as np


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts summed over all sequences.

    ``scores`` has a row per position, for concatenated sequences of the given ``lengths``, and a column per label.
    ``transitions[a, b]`` scores label ``b`` after label ``a``. Each step is vectorized over all active sequences.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_indices = [
        starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)
    ]
    emission_weights = np.exp(scores - scores.max(axis=1, keepdims=True), order="C")
    emissions = [emission_weights.take(indices, axis=0) for indices in step_indices]
    transition_weights = np.exp(transitions - transitions.max())
    ones = np.ones((len(transition_weights), 1))

    forward: list[np.ndarray] = []
    for emission in emissions:
        joint = (
            emission * (forward[-1][: len(emission)] @ transition_weights)
            if forward
            else emission
        )
        forward.append(joint / (joint @ ones))

    # Backward messages are scaled so that their product with the forward messages sums to one.
    marginals = np.empty_like(emission_weights)
    expected = np.zeros_like(transition_weights)
    backward = np.ones((len(lengths), len(transition_weights)))
    for step, batch_size in reversed(list(enumerate(batch_sizes))):
        marginals[step_indices[step]] = forward[step] * backward[:batch_size]
        if step:
            prev_forward = forward[step - 1][:batch_size]
            weighted_backward = emissions[step] * backward[:batch_size]
            message = weighted_backward @ transition_weights.T
            normalizer = (prev_forward * message) @ ones
            expected += (prev_forward / normalizer).T @ weighted_backward
            backward[:batch_size] = message / normalizer
    return marginals, expected * transition_weights
