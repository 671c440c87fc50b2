"""Reports on posts, threads, communities and authors."""
