"""The three classifiers: multinomial Naive Bayes, random forest and a neural network with one hidden layer."""
