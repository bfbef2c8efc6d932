"""Given names by script and gender, of English, German, French, Spanish and Russian."""

#: A name stands in one list only.
GIVEN_NAMES = {
    ("latin", "female"): """
        Abigail Ada Adela Adelaide Adele Adèle Adriana Agatha Agathe Agnes Agnès Aitana Alba Alejandra Alexandra Alice Alicia Aline Alison
        Amalia Amanda Amandine Amber Amelia Amélie Amy Ana Anabel Anaïs Andrea Angela Ángela Angelika Angélique Anita Anja Anke Ann Anna
        Anne Anneliese Annette Annie Antje Antonia Ariane Astrid Audrey Aurélie Aurora Ava Barbara Bárbara Beate Beatrice Béatrice Beatriz Becky
        Begoña Belén Bernadette Bertha Beth Bettina Betty Beverly Birgit Blanca Brenda Brigitte Brittany Britta Camila Camille Carina
        Carla Carlota Carmen Carol Carola Carole Carolina Caroline Caterina Catherine Cathy Cecilia Cécile Céline Chantal Charlotte Cheryl Chloe
        Chloé Christa Christel Christiane Christina Christine Cindy Claire Clara Clarissa Claudia Claudine Clémence Colette Concepción Conchita
        Constance Consuelo Corinna Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Delphine Denise Diana Diane Dolores
        Donna Doris Dorothea Dorothy Edith Eileen Elaine Eleanor Elena Eliane Elisa Elisabeth Élisabeth Elise Élise Elizabeth Elke Ella Ellen
        Elodie Élodie Eloise Elsa Elvira Emilia Emily Emma Encarnación Erika Esmeralda Esperanza Estelle Esther Eugenia Eugénie Eva Evelyn Fabienne
        Fatima Fátima Felicitas Fernanda Fiona Florence Franziska Françoise Frieda Friederike Gabriela Gabriele Gabrielle Gaëlle Geneviève Georgina
        Geraldine Gerda Gertrud Gisela Gisèle Gladys Gloria Greta Gudrun Guadalupe Hannah Hannelore Harriet Heather Heidi Heike Helen Helena
        Helene Hélène Helga Henriette Hildegard Ida Ilse Immaculada Inés Ines Inge Ingeborg Ingrid Inmaculada Irene Irène Iris Irma Irmgard Isabel Isabella
        Isabelle Jacqueline Jana Jane Janet Janice Janine Jasmin Jeanne Jeannette Jennifer Jenny Jessica Jill Joan Joanna Johanna Josefa
        Joséphine Josephine Joyce Juana Judith Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Katharina Katherine Kathleen Kathrin
        Kathryn Katja Katrin Kelly Kerstin Kimberly Klara Kristin Kristina Lara Larissa Laura Laure Laurence Lea Léa Leah Lena Leonie Leonor Leticia
        Lieselotte Lina Linda Lisa Liselotte Lola Lorena Lorraine Louisa Louise Lourdes Lucia Lucía Lucie Lucille Lucy Luisa Luise Lydia
        Lydie Madeleine Madison Magali Magdalena Manon Manuela Mareike Margaret Margarete Margarita Margaux Margot Marguerite Maria María Mariana
        Marianne Maribel Marie Marina Marion Marisol Marlene Marlies Marta Martha Martina Martine Mary Mathilde Maureen Mechthild Megan Melanie
        Mélanie Melissa Mercedes Mia Michaela Michèle Michelle Mireille Miriam Mónica Monica Monika Monique Montserrat Muriel Myriam Nadia
        Nadine Nancy Natalia Natalie Nathalie Nicole Nieves Nina Noelia Noémie Nora Norma Nuria Océane Odette Odile Olivia Olga Pamela Patricia
        Paula Paulette Pauline Penelope Petra Philippa Phyllis Pilar Rachel Ramona Raquel Rebecca Regina Renate Rhonda Rita Roberta Rocío
        Romane Rosa Rosalía Rosario Rosemarie Rosemary Roswitha Roxane Ruth Sabine Sabrina Samantha Sandra Sandrine Sara Sarah Sharon Sheila Shirley
        Sibylle Sigrid Silke Silvia Simone Sofia Sofía Solange Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Susan Susana Susanne Suzanne
        Svenja Sylvia Sylvie Tamara Tanja Tara Tatiana Teresa Theresa Thérèse Tiffany Tina Tracy Trinidad Ulrike Ursula Ute Valentina Valerie
        Valérie Vanessa Vera Verena Verónica Veronica Véronique Victoria Viktoria Violeta Virginia Virginie Viviane Wendy Wiebke Wilma Ximena Yolanda
        Yvette Yvonne Zoe Zoé""",
    ("latin", "male"): """
        Aaron Abraham Achim Adam Adolfo Adrian Adrián Adrien Agustín Alain Alan Albert Alberto Albrecht Alejandro Alex Alexander Alexandre Alexis
        Alfonso Alfred Alfredo Álvaro Amadeo Andre André Andreas Andrés Andrew Ángel Anthony Antoine Anton Antonio Armando Armin Arnaud Arnold Arthur
        Arturo Aurélien Axel Baptiste Barry Bastian Bastien Benedikt Benjamin Benjamín Benoît Bernard Bernardo Bernd Bernhard Bertrand Bjorn Björn Bob Boris
        Bradley Brandon Brian Bruce Bruno Bryan Burkhard Carl Carlos Carsten Cédric César Charles Chris Christian Christoph Christophe Christopher
        Claude Clemens Clément Connor Craig Cristian Cristóbal Curtis Cyril Damien Dan Daniel Danny David Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dirk
        Domingo Dominic Dominik Dominique Donald Douglas Dylan Eberhard Eckhard Edgar Edmund Eduardo Edward Edwin Emil Emiliano Emilio Emmanuel Enrique Eric Éric Erich Erik Ernest
        Ernesto Ernst Esteban Ethan Étienne Eugen Eugene Eugenio Fabian Fabián Fabien Fabrice Federico Felipe Felix Félix Ferdinand Fernando Fidel Florent Florian
        Francis Francisco François Franck Frank Franz Fred Frédéric Frederick Friedrich Fritz Gabriel Gareth Gary Gaspard Gavin Geoffrey Georg George Georges
        Gerald Gérard Gerardo Gerd Gerhard Germán Gilbert Gilles Gonzalo Gordon Graham Gregor Gregory Grégory Guido Guillaume Guillermo Günter Günther Gustav Gustavo
        Guy Hans Harald Harold Harry Hartmut Hector Héctor Heiko Heiner Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Hernán Holger Horst Howard Hubert Hugo Ian
        Ignacio Ingo Isaac Isaiah Ismael Iván Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeff Jeffrey Jens Jeremy Jérémy Jérôme Jerry Jesse Jesús Jim
        Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John Jon Jonas Jonathan Jordi Jorge Jörg José Josef Joseph Joshua Juan Jules Julian Julián Julien Julio Jürgen
        Justin Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Larry Lars Laurent Lawrence Leandro Leo Léo Leon Léon Leonard Leonardo Leonhard Leopold Liam Lionel
        Loïc Lorenzo Lothar Louis Luc Luca Lucas Lucien Ludovic Ludwig Luis Lukas Lutz Manfred Manuel Marc Marcel Marcelo Marco Marcos Marcus Mariano Mario Marius Markus Martin Martín
        Marvin Mateo Mathias Mathieu Mathis Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz Nathan Nathaniel Neil
        Nicholas Nicolas Nicolás Niels Nikolaus Noah Norbert Octavio Olaf Oliver Olivier Omar Óscar Oscar Oskar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Phillip
        Pierre Quentin Rafael Raimund Rainer Ralf Ralph Ramón Randy Raphael Raphaël Raúl Raymond Reiner Reinhard René Ricardo Richard Robert Roberto Robin Rodolfo Rodrigo Roger Roland Rolf
        Romain Roman Ronald Rubén Rudolf Rüdiger Rupert Russell Ryan Salvador Samuel Santiago Scott Sean Sebastian Sebastián Sébastien Serge Sergio Siegfried Simon Simón Stefan Stephan Stéphane
        Stephen Steve Steven Stuart Sven Sylvain Terry Theodor Theodore Théo Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Torsten Travis Trevor Tristan Tyler Udo Ulrich
        Uwe Valentin Vicente Víctor Victor Vincent Volker Walter Werner Wilfried Wilhelm William Wolfgang Xavier Yann Yannick Yves Zachary""",
    ("cyrillic", "female"): """
        Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вероника Виктория Галина Дарья Диана Евгения Екатерина
        Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Ксения Лариса Лидия Людмила Маргарита Марина Мария Милана Надежда Наталия
        Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "male"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид
        Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Юрий Яков Ярослав""",
}
#: Names that are ordinary words too, or places and months; they count where a surname or a title stands beside them.
ALSO_WORDS = {
    ("latin", "female"): "April Autumn Carmel Daisy Dawn Faith Florida Grace Holly Hope Ivy Joy June Lily Luz May Paz Pearl Rose Ruby Sandy Sol Summer Violet",
    ("latin", "male"): "Art Austin Bill Chase Chuck Dale Dean Drew Earl Ernie Frederic Grant Jordan Mark Mason Miles Nick Pat Ray Rob Rod Sterling Wade Will",
    ("cyrillic", "female"): "Вера Любовь Роза",
    ("cyrillic", "male"): "Мир",
}
