"""DataFrame operators, parameterised by column names and composable with ``DataFrame.transform``."""
