"""The default model: features, preprocessing, decision trees and training."""
