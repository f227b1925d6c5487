"""Query plans: DataFrame -> DataFrame functions answering one question each."""
