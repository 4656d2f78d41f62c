"""Exceptions raised by tastegrid jobs."""


class TasteGridError(Exception):
    """Base class of every error raised by this package."""


class EmptyInputError(TasteGridError):
    """Raised when a job that requires ratings receives empty input."""


class InvalidLinesError(TasteGridError):
    """Raised when a strict-mode load encounters lines that are not valid ratings."""


class DivergenceError(TasteGridError):
    """Raised when training produces a vector with a NaN or infinite component."""

    def __init__(self, context: str):
        super().__init__(
            f"A factor vector became non-finite {context}. Lower the step size or rescale the ratings."
        )


class StoreError(TasteGridError):
    """Raised when a directory of saved results cannot be used for the requested operation."""
