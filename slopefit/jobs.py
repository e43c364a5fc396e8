"""Job registry, keyed by name. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from slopefit import plans, streaming

JOBS = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}
