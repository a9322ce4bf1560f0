"""Memory of Python worker processes, which Spark keeps for later stages."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa

from orderlake.llm import rolling


def release() -> None:
    """Give back to the system what earlier tasks of this process have freed or left in tables."""
    rolling.forget_powers()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
