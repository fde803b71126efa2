"""Exceptions and warnings for expected failure conditions, as opposed to bugs in a job."""


class BlotterError(RuntimeError):
    """Base class for errors that tell an operator what to fix."""


class RefusedInputError(BlotterError):
    """The input cannot be loaded. No warehouse table has been modified."""


class IncompleteBuildError(BlotterError):
    """The tables have never been built, or the last build did not complete."""


class LiveWarehouseError(BlotterError):
    """The write would corrupt a fully built warehouse. Nothing has been modified."""


class UnsafeOverwriteError(BlotterError):
    """Overwriting a table would delete unrelated files or the write's own input."""


class IntegrityCheckError(BlotterError):
    """A star schema does not reconcile with its raw table or is internally inconsistent."""


class SimulatedFailure(Exception):
    """An injected failure that aborts a job to test its recovery."""


class NotConvergedWarning(RuntimeWarning):
    """A model fit hit its iteration limit before converging. The result may be less accurate."""
