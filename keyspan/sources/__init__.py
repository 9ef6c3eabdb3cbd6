"""Reading record topics and publishing topic folders."""
