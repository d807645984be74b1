"""Follow recommendations based on friends of friends, account similarity, random walks and learned models."""
