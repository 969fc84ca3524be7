"""Exceptions raised for invalid job input."""


class InvalidInputError(Exception):
    """Base class for errors caused by a job's input rather than by its code or the cluster."""


class MissingInputError(InvalidInputError, FileNotFoundError):
    """A required file or stored dataset does not exist."""


class MissingColumnsError(InvalidInputError, ValueError):
    """An input is missing required columns."""


class UnsupportedLayerError(InvalidInputError, ValueError):
    """A district layer is unreadable or uses an unsupported coordinate reference system."""


class QualityGateError(InvalidInputError, ValueError):
    """The data failed a quality gate, so nothing was published."""
