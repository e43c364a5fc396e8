"""Operators that turn a raw crawl into a training corpus for language models.

Document tables have `doc_id` (bigint) and `text` columns. Unless documented otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Intermediate tables are written under `spark.checkpoint.dir`, and all randomness comes from
  hashing the data, so tasks retried after executor loss produce the same rows.
- Skewed keys are handled by map-side aggregation, salting, or joins that adaptive query execution
  (AQE) can split. Leave `spark.sql.adaptive.enabled` on.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
