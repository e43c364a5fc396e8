"""The parameters of gradient-descent regression, their defaults and their valid values."""

import math
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.ml.param import Param, Params, TypeConverters, shared

from slopefit.errors import InvalidParams
from slopefit.functions.hashing import DEFAULT_SEED

_Stage = TypeVar("_Stage", bound=Params)

CHOICES = {
    "optimizer": ("constant", "adagrad", "lineSearch", "spectral"),
    "loss": ("squaredError", "huber"),
    "solver": ("auto", "moments", "scan"),
    "batchBy": ("hash", "modulo"),
    "handleInvalid": ("error", "keep"),
}


def param(name: str, doc: str, convert: Callable[[Any], Any]) -> Param:
    """Declare a parameter in a class body."""
    return Param(Params._dummy(), name, doc, convert)


def with_accessors(cls: type[_Stage]) -> type[_Stage]:
    """Give a stage the usual `getX` and `setX` for each parameter that lacks them."""

    def accessors(name: str) -> dict[str, Callable]:
        return {
            "get": lambda self: self.getOrDefault(name),
            "set": lambda self, value: self._set(**{name: value}),
        }

    for name in dir(cls):
        if isinstance(declared := getattr(cls, name), Param):
            for verb, method in accessors(name).items():
                method.__name__ = verb + name[0].upper() + name[1:]
                method.__doc__ = f"{verb.title()} {name}: {declared.doc}"
                if not hasattr(cls, method.__name__):
                    setattr(cls, method.__name__, method)
    return cls


class RegressionParams(
    shared.HasMaxIter,
    shared.HasStepSize,
    shared.HasTol,
    shared.HasFitIntercept,
    shared.HasStandardization,
    shared.HasSeed,
    shared.HasWeightCol,
    shared.HasRegParam,
    shared.HasElasticNetParam,
    shared.HasValidationIndicatorCol,
):
    """Shared by the estimator and by its model, which keeps a record of how it was trained."""

    optimizer = param(
        "optimizer",
        "how long a step is: constant (stepSize), adagrad (per feature), lineSearch (the best "
        "step along each gradient) or spectral (self-tuning, starting from stepSize).",
        TypeConverters.toString,
    )
    momentum = param(
        "momentum",
        "the share of its velocity that the constant optimizer keeps at each step, in [0, 1).",
        TypeConverters.toFloat,
    )
    decorrelate = param(
        "decorrelate",
        "for lineSearch and spectral: whether strongly correlated dense features are decorrelated, "
        "which changes the way to the minimum but not the minimum.",
        TypeConverters.toBoolean,
    )
    loss = param("loss", "squaredError or huber.", TypeConverters.toString)
    huberThreshold = param(
        "huberThreshold",
        "the absolute residual, in the label's units, beyond which the huber loss is linear.",
        TypeConverters.toFloat,
    )
    solver = param(
        "solver",
        "where gradients come from: scan (a pass over the rows per step), moments (one pass in "
        "all; squared error on dense rows only) or auto (moments where possible).",
        TypeConverters.toString,
    )
    numBatches = param(
        "numBatches",
        "the number of disjoint mini-batches that the steps cycle through; 1 is full batch.",
        TypeConverters.toInt,
    )
    idCol = param(
        "idCol",
        "the column that decides a row's mini-batch. If unset, its features and label do.",
        TypeConverters.toString,
    )
    batchBy = param(
        "batchBy",
        "hash (random batches, by seed) or modulo (idCol modulo numBatches).",
        TypeConverters.toString,
    )
    accuracy = param(
        "accuracy",
        "for the spectral optimizer: stop when every coefficient and the intercept are within "
        "about this distance of the minimiser, in the table's units, and fail if that isn't "
        "reached. Sparse and very wide rows need a pure L2 penalty for it. 0 switches it off.",
        TypeConverters.toFloat,
    )
    gapTol = param(
        "gapTol",
        "for the spectral optimizer with a pure L2 penalty: stop when the objective is provably "
        "within this share of its minimum. 0 switches it off.",
        TypeConverters.toFloat,
    )
    validationTol = param(
        "validationTol",
        "with validationIndicatorCol: stop when a step lowers the held-out loss by no more than "
        "this share, and keep the best step's model.",
        TypeConverters.toFloat,
    )
    failOnDivergence = param(
        "failOnDivergence",
        "whether a run whose loss grows raises an error instead of returning its model.",
        TypeConverters.toBoolean,
    )
    initialTerms = param(
        "initialTerms",
        "the coefficients and then the intercept to start from. If unset, all are zero.",
        TypeConverters.toListFloat,
    )
    statePath = param(
        "statePath",
        "a shared folder in which progress is saved, and from which a later run resumes.",
        TypeConverters.toString,
    )
    stateInterval = param(
        "stateInterval",
        "the number of steps between saves to statePath.",
        TypeConverters.toInt,
    )
    handleInvalid = param(
        "handleInvalid",
        "what scoring does with a vector of the wrong width: error, or keep (a null prediction).",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            maxIter=100,
            stepSize=0.5,
            tol=1e-6,
            seed=DEFAULT_SEED,
            regParam=0.0,
            optimizer="constant",
            momentum=0.0,
            decorrelate=False,
            loss="squaredError",
            huberThreshold=1.0,
            solver="auto",
            numBatches=1,
            batchBy="hash",
            accuracy=0.0,
            gapTol=0.0,
            validationTol=0.01,
            failOnDivergence=True,
            stateInterval=1,
            handleInvalid="error",
        )

    def settings(self) -> dict[str, Any]:
        """Every parameter's value by name; None where it is unset."""
        return {
            p.name: self.getOrDefault(p) if self.isDefined(p) else None
            for p in self.params
        }

    def validate(self) -> None:
        """Raise one error that lists every invalid value or combination."""
        settings = self.settings()
        rules = _range_rules(settings) | _combination_rules(settings)
        if broken := [rule for rule, holds in rules.items() if not holds]:
            raise InvalidParams("; ".join(broken))


def _range_rules(settings: dict[str, Any]) -> dict[str, bool]:
    rules = {}
    for name, options in CHOICES.items():
        rules[f"{name} must be one of {', '.join(options)}"] = settings[name] in options
    for name in ("stepSize", "huberThreshold", "numBatches", "stateInterval"):
        rules[f"{name} must be finite and positive"] = 0 < settings[name] < math.inf
    for name in ("maxIter", "tol", "accuracy", "gapTol", "regParam"):
        rules[f"{name} must be finite and not negative"] = (
            0 <= settings[name] < math.inf
        )
    for name in ("momentum", "validationTol"):
        rules[f"{name} must be in [0, 1)"] = 0 <= settings[name] < 1
    rules["elasticNetParam must be in [0, 1]"] = 0 <= settings["elasticNetParam"] <= 1
    rules["initialTerms must be finite"] = all(
        map(math.isfinite, settings["initialTerms"] or [])
    )
    return rules


def _combination_rules(settings: dict[str, Any]) -> dict[str, bool]:
    optimizer = settings["optimizer"]
    penalty = settings["regParam"]
    constant = optimizer == "constant"
    spectral = optimizer == "spectral"
    quadratic = (
        settings["loss"] == "squaredError" and not penalty * settings["elasticNetParam"]
    )
    return {
        "momentum needs the constant optimizer": constant or not settings["momentum"],
        "the spectral optimizer needs numBatches=1": not spectral
        or settings["numBatches"] == 1,
        "lineSearch needs squaredError and no L1 penalty": optimizer != "lineSearch"
        or quadratic,
        "decorrelate needs the lineSearch or spectral optimizer": (
            optimizer in ("lineSearch", "spectral") or not settings["decorrelate"]
        ),
        "accuracy needs the spectral optimizer": spectral or not settings["accuracy"],
        "gapTol needs the spectral optimizer, squaredError and a pure L2 penalty": (
            not settings["gapTol"] or (spectral and quadratic and penalty > 0)
        ),
        "batchBy=modulo needs idCol": settings["batchBy"] != "modulo"
        or bool(settings["idCol"]),
    }
