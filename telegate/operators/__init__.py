"""DataFrame operators: the contract and gate, metrics, assertions, batching and more."""
