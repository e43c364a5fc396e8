"""Exceptions raised during training and scoring."""


class SlopefitError(Exception):
    """Base class for errors caused by data or configuration rather than by a bug."""


class InvalidParams(SlopefitError, ValueError):
    """A parameter is out of range or incompatible with another parameter or the data."""


class InvalidInputError(SlopefitError, ValueError):
    """A table has a missing column, a column of the wrong type, or an invalid row."""


class NoTrainingRowsError(InvalidInputError):
    """No rows are available for training or testing."""


class NoUniqueSolutionError(SlopefitError):
    """The least-squares solution is not unique because features are constant or collinear."""


class NoUsableModelError(SlopefitError):
    """No saved or published model matches the request."""


class DivergenceError(SlopefitError):
    """Training diverged: the loss is increasing."""


class StateMismatchError(SlopefitError):
    """Saved training state was created with different parameters or data."""


class NotConvergedError(SlopefitError):
    """Gradient descent stopped before reaching the requested tolerance."""


class LoadAlreadyClosedError(StateMismatchError):
    """Late-arriving rows belong to a load already finalized by subsequent loads."""
