"""Streaming jobs. Each exported job takes `(spark, data_dir)`, processes all available input and
returns its output. Use each module's `start_` functions to run the jobs continuously.
"""

from slopefit.streaming.label_join import stream_label_join
from slopefit.streaming.learning import stream_online_descent, stream_source_fits
from slopefit.streaming.model_swap import stream_model_swap
from slopefit.streaming.scoring import stream_scoring
from slopefit.streaming.window_error import stream_window_error

__all__ = [
    "stream_label_join",
    "stream_model_swap",
    "stream_online_descent",
    "stream_scoring",
    "stream_source_fits",
    "stream_window_error",
]
