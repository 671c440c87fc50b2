"""Analysis of the reply network between authors."""
