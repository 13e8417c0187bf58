"""``Column`` builders made only of Spark built-ins, so they stay inside generated code."""
