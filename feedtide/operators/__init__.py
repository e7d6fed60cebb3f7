"""DataFrame transformations for analysing statuses, messages, posts and scores."""
