"""Warning category for iterative fits that fail to converge."""


class ConvergenceWarning(UserWarning):
    """A fit hit its iteration limit before converging. A warnings filter can make this an error."""
