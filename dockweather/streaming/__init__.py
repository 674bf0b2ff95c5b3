"""Structured Streaming jobs over landed trip files.

Trip files land one at a time in ``loaded_at`` order; each job reads the
landing folder as a file stream (one file per micro-batch), keeps its
progress in a checkpoint folder, and so resumes after a stop without losing
or repeating a file.
"""

from dockweather.streaming.landed import trip_stream

__all__ = ["trip_stream"]
