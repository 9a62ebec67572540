"""DataFrame-in, DataFrame-out steps of the mortality flow."""
