"""Operators for site content: profiles, follower lists, homepages and timelines."""
