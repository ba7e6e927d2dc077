"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` has the same eigenvectors as ``A``, with eigenvalues above the shift mapped to 1
and those below to -1. This gives the projector onto the upper invariant subspace, and the two subspaces are then split
recursively.
"""

import math

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Enough iterations for every singular value above `EPSILON` to converge to 1.
_HALLEY_STEPS = 6
_MAX_EXTRA_SHIFTS = 20


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the optimal Halley iteration weights for singular values between ``lower_bound`` and 1."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = math.sqrt(1 + gamma)
    a = root + math.sqrt(2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a symmetric matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH)."""
    size, lower_bound = len(matrix), EPSILON
    iterate = matrix / np.linalg.norm(matrix)
    for _ in range(_HALLEY_STEPS):
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([math.sqrt(c) * iterate, np.eye(size)])).Q
        iterate = b / c * iterate + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        iterate = (iterate + iterate.T) / 2
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
    return iterate


def _find_invariant_subspaces(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases for two complementary invariant subspaces of a non-diagonal block.

    The first shift is the median of the diagonal, which tends to bisect the spectrum. If it coincides with an
    eigenvalue, retry with random shifts close enough to the mean eigenvalue to guarantee an eigenvalue on each side.
    """
    size, identity = len(block), np.eye(len(block))
    centered = block - np.trace(block) / size * identity
    max_shift = np.linalg.norm(centered) / size
    for shift in [
        np.median(np.diag(centered)),
        *rng.uniform(-max_shift, max_shift, _MAX_EXTRA_SHIFTS),
    ]:
        projector = (polar_factor(centered - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            ).Q
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ initial_basis, mode="complete").Q, [rank]
            )
            if np.linalg.norm(lower_basis.T @ centered @ upper_basis) <= tolerance:
                return [upper_basis, lower_basis]
    raise ArithmeticError("no shift splits the spectrum")


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and its unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    rng = np.random.default_rng(0)
    tolerance = 16 * EPSILON * math.sqrt(len(matrix)) * np.linalg.norm(matrix / scale)
    pending_blocks = [(matrix / scale, np.eye(len(matrix)))]
    eigenvalues = []
    bases = []
    while pending_blocks:
        block, basis = pending_blocks.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(np.triu(block, 1)) <= tolerance:
            eigenvalues += list(np.diag(block))
            bases.append(basis)
        else:
            subspaces = _find_invariant_subspaces(block, tolerance, rng)
            pending_blocks += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in subspaces
            ]
    descending_order = np.argsort(np.negative(eigenvalues), kind="stable")
    eigenvectors = np.hstack(bases)[:, descending_order]
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvectors))
    ]
    return scale * np.array(eigenvalues)[descending_order], eigenvectors * np.sign(
        largest_entries
    )
